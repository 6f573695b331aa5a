from itertools import product

import numpy as np
import pytest

from tests.conftest import scale_dir
from trigon.llm.line_quality import fit, learn_quality, line_features, line_quality_report, marginals, quality_scores, score_texts

# Good and bad texts, made up for the test.
GOOD = "The river was low that summer, and the boats stayed in the harbour.\nPeople walked along the wall in the evening."
BAD = "$$$ | ### | 404 | >>> | ### | 000\n### ### ### $$$ $$$ 111 | 222 | 333\n$$$ | ### | 404 | >>> | ### | 000"


def model():
    return fit([(line_features(text)[0], label) for text, label in [(GOOD, 1), (BAD, 0), (GOOD[20:], 1), (BAD[9:], 0)]])


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(3)
    sizes, moves = [5, 1, 3], rng.normal(size=(2, 2))
    filled = np.arange(5)[:, None] < np.array(sizes)
    good = rng.normal(size=(5, 3)) * filled
    p, pairs = marginals(good, filled, moves)
    want_pairs = np.zeros((2, 2))
    for k, size in enumerate(sizes):
        weights = {}
        for labels in product((0, 1), repeat=size):
            weights[labels] = np.exp(good[:size, k] @ labels + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
        total = sum(weights.values())
        for t in range(size):
            assert p[t, k] == pytest.approx(sum(w for labels, w in weights.items() if labels[t]) / total)
        for labels, w in weights.items():
            for a, b in zip(labels, labels[1:]):
                want_pairs[a, b] += w / total
    assert pairs == pytest.approx(want_pairs)


def test_a_mixed_text_scores_between_a_good_and_a_bad_one():
    bad, mixed, good = score_texts([BAD, f"{GOOD}\n{BAD}\n{BAD}", GOOD], model())
    assert bad < 0.2 < mixed < 0.8 < good


def test_held_out_documents_are_told_apart(spark):
    tables = scale_dir("sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality").where("quality in (0, 1)")
    rows = line_quality_report(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and {r["quality"] for r in rows} == {0, 1}
    for quality in (0, 1):
        of_label = [r["predicted"] == quality for r in rows if r["quality"] == quality]
        assert np.mean(of_label) >= 0.9


def test_odd_texts_and_labels(spark, make_docs):
    texts = [None, "", " \n\t\n", GOOD, GOOD, "word " * 200_000, "\n" * 1000 + "é🎉"]
    docs = make_docs([*enumerate(texts), (3, GOOD), (None, BAD)])
    rows = quality_scores(docs, model()).collect()
    scores = {r["doc_id"]: r["score"] for r in rows}
    assert len(rows) == len(texts) + 2 and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] == scores[2] and scores[3] == scores[4]
    assert quality_scores(docs.limit(0), model()).collect() == []

    # Without a usable label there is nothing to learn from.
    labels = spark.createDataFrame([(3, None), (None, 1), (4, 7)], "doc_id long, quality int")
    assert learn_quality(docs, labels) is None
    assert {r["score"] for r in quality_scores(docs, None).collect()} == {0.5}
