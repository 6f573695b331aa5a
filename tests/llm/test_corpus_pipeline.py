"""The stages one after another, on documents made up for the test."""

import random

import corpus_pipeline
from trigon.llm.sentence_pieces import decoded, default_model

SHARED = "This line of terms and conditions stands at the end of very many different pages."


def prose(seed, n=120):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(3, 9))) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n, 12))


def run(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, str(folder))
    return out.select("doc_id", "source", decoded(out["piece_ids"], default_model()).alias("text")).collect()


def test_stages_follow_on_each_other(spark, make_docs, tmp_path):
    clean = {i: f"{prose(i)}\n{SHARED}" for i in range(12)}
    copy = clean[3].replace(" ", "  ", 1)
    odd = [(20, None), (21, ""), (22, "too short"), (23, "again and again " * 80), (24, copy), (0, clean[0])]
    rows = run(spark, make_docs([(i, t, "web") for i, t in [*clean.items(), *odd]]), tmp_path)
    texts = {r["doc_id"]: r["text"] for r in rows}
    # All lines of the copy stood in an earlier document, so nothing of it is left.
    assert texts.pop(24) == ""
    assert set(texts) == set(clean)
    # A single source is taken once, and only the first document keeps the shared line.
    assert sum(SHARED in text for text in texts.values()) == 1
    assert all(texts[i].startswith(prose(i)) for i in clean)


def test_stages_keep_the_columns_of_documents(spark, make_docs):
    docs = make_docs([(i, prose(i), "web") for i in range(3)])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns


def test_empty_table(spark, make_docs, tmp_path):
    assert run(spark, make_docs([(1, "x")]).limit(0), tmp_path) == []
