import random
from collections import Counter

import numpy as np
import pytest

from trigon.llm.passage_dedup import repeated_windows, without_repeated_passages


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    often = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if often[d[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), kept))
    return out


def test_backward_extension_finds_all_repeated_windows():
    rng = random.Random(1)
    for length in (1, 2, 5, 12):
        for _ in range(30):
            data = np.array([rng.choice([0, 98, 98, 99, 100]) for _ in range(rng.randrange(1, 90))])
            windows = [tuple(data[i : i + length]) for i in range(len(data) - length + 1)]
            want = [0 not in w and windows.count(w) > 1 for w in windows] + [False] * min(length - 1, len(data))
            assert repeated_windows(data, length).tolist() == want[: len(data)]


@pytest.mark.parametrize("group_passages", [5000, 2])
def test_random_texts_match_brute_force(make_docs, group_passages):
    rng = random.Random(7)
    pool = ["".join(rng.choice("abcdé ") for _ in range(rng.randrange(5, 90))) for _ in range(12)]
    texts = ["".join(rng.choice([*pool, "x", "yz", "".join(rng.choice("abcdé ") for _ in range(30))]) for _ in range(rng.randrange(7))) for _ in range(50)]
    texts += ["ab" * 60, "q" * 200, texts[0], None, ""]
    out = without_repeated_passages(make_docs(list(enumerate(texts))), 40, 20, group_passages)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in out.collect()}
    assert got == dict(enumerate(brute(texts, 40)))


def test_odd_rows(make_docs):
    text = " ".join(str(i) for i in range(200))
    docs = make_docs([(1, text), (1, text), (None, text[:300]), (2, "z" * 100_000), (3, None)])
    got = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"], r["n_spans"]) for r in without_repeated_passages(docs).collect())
    assert got == [(0, 300, 0, 0), (1, len(text), len(text), 1), (1, len(text), len(text), 1), (2, 100_000, 100_000, 1), (3, 0, 0, 0)]
    assert without_repeated_passages(docs.limit(0)).collect() == []
