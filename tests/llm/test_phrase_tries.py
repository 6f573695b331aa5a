import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from trigon.llm.phrase_tries import Trie, collocations


def brute(rows, least, top):
    """The same phrases by counting every run of words."""
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                count[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {(p[i:j], a) for p, a in chosen.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in chosen.items():
            score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if (p, a) not in inside:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def made_up_rows():
    rng = random.Random(5)
    words = ["the", "The", "of", "New", "York", "city", "état", " x", "a-b", "z", "q\x00"]
    rows = []
    for i in range(250):
        parts = [rng.choice(["new york city of light", "a a a a", "one two three four five six"]) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randrange(30))]
        rows.append((rng.choice(["en", "fr", None, "und"]), "".join(p + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for p in parts)))
    return [*rows, *rows[:5], ("en", None), (None, ""), ("en", "new york " * 5000)]


@pytest.mark.parametrize("words,phrases", [(1000, 1000), (5, 1000), (1000, 70)])
def test_phrases_match_counting_every_run(spark, words, phrases):
    rows = made_up_rows()
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, word string").repartition(3)
    got = sorted(tuple(r) for r in collocations(docs, 6, top=40, broadcast_words=words, broadcast_phrases=phrases).collect())
    assert got == brute(rows, 6, 40)


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_a_trie_finds_its_phrases_and_no_others():
    rng = np.random.default_rng(2)
    whole = {tuple(rng.integers(1, 40, rng.integers(1, 5)).tolist()) for _ in range(900)}
    phrases = sorted({p[:k] for p in whole for k in range(1, len(p) + 1)}, key=lambda p: (len(p), rng.random()))
    table = np.array([p + (0,) * (4 - len(p)) for p in phrases])
    trie = Trie(table)
    for size in range(1, 5):
        asked = rng.integers(0, 42, (3000, size))
        nodes = trie.walk(asked)
        assert all((node >= 0) == (tuple(q) in set(phrases)) for node, q in zip(nodes, asked.tolist()))
        assert all(phrases[trie.phrase[node]] == tuple(q) for node, q in zip(nodes, asked.tolist()) if node >= 0)
