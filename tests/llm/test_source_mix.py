from collections import Counter

from trigon.llm.source_mix import mix_sources, mixed_documents


def test_targets_share_all_words_by_weight_up_to_the_limit(make_docs):
    # Sizes 100, 100, 1000 and 10 words with weights 5, 2, 1 and 5 again.
    sizes = {"a": 100, "b": 100, "c": 1000, None: 10}
    docs = make_docs([(i * 10 + k, "w " * (n // 10), s) for i, (s, n) in enumerate(sizes.items()) for k in range(10)])
    rows = mix_sources(docs).collect()
    got = {r["row"]["source"]: (r["source_size"], r["target"]) for r in rows}
    assert got == {"a": (100, 300.0), "b": (100, 300.0), "c": (1000, 580.0), None: (10, 30.0)}
    copies = Counter((r["row"]["source"], r["copies"]) for r in rows)
    assert copies["a", 3] == copies["b", 3] == copies[None, 3] == 10
    assert {r["row"]["doc_id"]: r["copies"] for r in rows} == {r["row"]["doc_id"]: r["copies"] for r in mix_sources(docs.repartition(7)).collect()}
    assert Counter(r["doc_id"] for r in mixed_documents(docs).collect()) == Counter({r["row"]["doc_id"]: r["copies"] for r in rows if r["copies"]})


def test_taken_words_come_near_the_target(make_docs):
    docs = make_docs([(i, "w " * (1 + i % 7), "ab"[i % 2]) for i in range(6000)])
    rows = mix_sources(docs).collect()
    for source in "ab":
        own = [r for r in rows if r["row"]["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) / own[0]["target"] - 1) < 0.05


def test_odd_rows(make_docs):
    docs = make_docs([(1, None, "a"), (1, "", "a"), (None, " \t\x0b\n", None), (2, "\nx y z ", "b")])
    assert sorted((r["size"], r["copies"]) for r in mix_sources(docs).collect()) == [(0, 0), (0, 0), (0, 0), (2, 1)]
    assert mixed_documents(docs).columns == docs.columns
    assert mix_sources(docs.limit(0)).collect() == []
    assert {r["copies"] for r in mix_sources(docs.where("doc_id = 1")).collect()} == {0}
