import random
import re
from collections import Counter, defaultdict

import pytest

from trigon.llm.spelling_grams import spelling_variants


def brute(texts, least=2, ratio=10):
    """The same table by comparing words through all their deletions."""
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    count = Counter(w for t in lower for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 7)
    n = {w: c for w, c in count.items() if c >= least}
    cut = lambda w: {w[:i] + w[i + 1 :] for i in range(len(w))}
    by = defaultdict(set)
    for w in n:
        for i in range(len(w)):
            by[i, w[:i] + w[i + 1 :]].add(w)
    near = {w: {v for i in range(len(w)) for v in by[i, w[:i] + w[i + 1 :]]} - {w} for w in n}
    for w in n:
        for v in cut(w) & n.keys():
            near[w].add(v)
            near[v].add(w)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), form[w] and n[form[w]]))
    return sorted(out)


def made_up_texts():
    rng = random.Random(11)
    letters = "aaabcdeeeeinnnorstéü"
    stems = ["".join(rng.choice(letters) for _ in range(rng.randrange(7, 12))) for _ in range(60)] + ["ananananan", "aaaaaaa", "aaaaaaaa", "x" * 90, "longword" * 20]
    texts = []
    for _ in range(4000):
        word = rng.choice(stems)
        for _ in range(rng.choice([0, 0, 0, 0, 1, 1, 2])):
            i = rng.randrange(len(word) + 1)
            word = word[:i] + rng.choice(["", rng.choice(letters)]) + word[i + rng.randrange(2) :]
        texts.append(rng.choice([word, word.upper() if word.isascii() else word]))
    return [" ".join(texts[i : i + 40]) + rng.choice([" 日x1", ".", ""]) for i in range(0, len(texts), 40)]


@pytest.mark.parametrize("frequent,block_rows", [(500, 50_000), (5, 50_000), (0, 20)])
def test_variants_match_comparing_all_words(make_docs, frequent, block_rows):
    texts = [*made_up_texts(), None, "", "y" * 30_000, "y" * 30_000 + " " + "y" * 29_999 + " " + "y" * 29_999]
    docs = make_docs(list(enumerate(texts)))
    got = spelling_variants(docs, frequent=frequent, block_rows=block_rows).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == brute(texts)


def test_no_words(make_docs):
    assert spelling_variants(make_docs([(1, None)])).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(make_docs([]), letters=5)
