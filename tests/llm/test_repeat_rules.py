import random

import numpy as np

from trigon.llm.repeat_rules import acceptable_documents, judged_documents, longest_repeats, measure


def brute_longest(words):
    out = [0] * len(words)
    for i in range(len(words)):
        for j in range(len(words)):
            k = 0
            while i != j and max(i, j) + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            out[i] = max(out[i], k)
    return out


def test_longest_repeats_match_brute_force():
    rng = random.Random(1)
    for _ in range(100):
        texts = [[rng.choice("abc") for _ in range(rng.randrange(25))] for _ in range(3)]
        words = np.array([i * 1000 + ord(w) for i, t in enumerate(texts) for w in t], np.int64)
        sizes = [len(t) for t in texts]
        assert longest_repeats(words, np.repeat(np.cumsum(sizes), sizes)).tolist() == sum(map(brute_longest, texts), [])


def test_measures_match_their_definitions():
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a", "b", "cé", "#", " ", " ", "\n", "\t", "\x0b", " "]) for _ in range(rng.randrange(90))) for _ in range(80)]
    for text, got in zip(texts, measure(texts, 4).itertuples(index=False)):
        words = text.encode().split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        longest = brute_longest(words)
        covered = {i + k for i, n in enumerate(longest) if n >= 4 for k in range(n)}
        assert tuple(got) == (
            len(words),
            sum(len(w.decode()) for w in words),
            text.count("#"),
            len(lines) - len(set(lines)),
            len(again),
            len(covered),
            max(longest, default=0),
        )


def test_verdicts_and_odd_rows(make_docs):
    plain = " ".join(f"w{i}" for i in range(60))
    passage = " ".join(f"p{i}" for i in range(220))
    rest = " ".join(f"r{i}" for i in range(900))
    rows = [(1, plain), (1, plain), (2, None), (3, ""), (None, plain), (4, "one two three " * 40), (5, f"{passage} {rest} {passage}"), (6, "x " * 300_000)]
    docs = make_docs(rows)
    got = sorted((r["row"]["doc_id"] or 0, r["base_failed"], r["kept"]) for r in judged_documents(docs).collect())
    assert got == [(0, False, True), (1, False, True), (1, False, True), (2, True, False), (3, True, False), (4, True, False), (5, False, False), (6, True, False)]
    assert acceptable_documents(docs).columns == docs.columns
    assert judged_documents(docs.limit(0)).collect() == []
