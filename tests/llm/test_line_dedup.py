import random

import pytest

from trigon.llm import line_dedup
from trigon.llm.line_dedup import deduplicated_lines, documents_without_repeated_lines


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(rows, min_words, near):
    """Every line against every earlier one. Rows are in order of their ids."""
    lines = [(i, n, line.encode().split()) for i, (_, text) in enumerate(rows) for n, line in enumerate((text or "").split("\n"))]
    first = {}
    for i, n, words in lines:
        first.setdefault(tuple(words), (i, n))
    gone = set()
    for i, n, words in lines:
        if len(words) < min_words:
            continue
        if first[tuple(words)] != (i, n):
            gone.add((i, n))
        elif len(words) >= near:
            if any(at < (i, n) and len(w) >= near and one_edit(list(w), words) for w, at in first.items() if list(w) != words):
                gone.add((i, n))
    # All copies of a line that is near an earlier one go too.
    return {
        rows[i][0]: None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in gone)
        for i, (_, text) in enumerate(rows)
    }


def test_random_lines_match_brute_force(make_docs):
    rng = random.Random(5)
    base = [[rng.choice("abcdefgh") for _ in range(rng.randrange(1, 9))] for _ in range(12)]

    def line():
        words = list(rng.choice(base))
        at = rng.randrange(len(words))
        edit = rng.random()
        if edit < 0.3:
            words[at] = rng.choice("abcxyz")
        elif edit < 0.5:
            del words[at]
        elif edit < 0.6:
            words.insert(at, "é")
        return " ".join(words)

    rows = [(i, "\n".join(line() for _ in range(rng.randrange(0, 6)))) for i in range(60)]
    got = {r["row"]["doc_id"]: r["text"] for r in deduplicated_lines(make_docs(rows), 2, 4).collect()}
    assert got == brute(rows, 2, 4)


def test_odd_rows(make_docs):
    line = "one two three four five six seven eight nine ten"
    rows = [(1, line), (1, line), (2, None), (3, ""), (4, f"{line}\n\n  \n{line} eleven\nshort one"), (None, "a null id comes first of all"), (9, "a null id comes first of all"), (10, "word " * 30_000)]
    out = documents_without_repeated_lines(make_docs(rows))
    got = sorted(((r["doc_id"] or 0, r["text"]) for r in out.collect()), key=str)
    want = [(0, "a null id comes first of all"), (1, line), (1, line), (2, None), (3, ""), (4, "\n  \nshort one"), (9, ""), (10, "word " * 30_000)]
    assert got == sorted(want, key=str)
    assert out.columns == make_docs(rows).columns
    assert documents_without_repeated_lines(make_docs(rows).limit(0)).collect() == []


def test_short_lines_go_when_they_repeat(make_docs):
    rows = [(1, "Menu\nRead more\n\na"), (2, "Read more\nMenu\n\nb"), (3, "Menu")]
    got = {r["row"]["doc_id"]: r["text"] for r in deduplicated_lines(make_docs(rows)).collect()}
    assert got == {1: rows[0][1], 2: "\nb", 3: ""}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("block", [500, 3])
def test_near_lines_match_brute_force(make_docs, monkeypatch, block):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", block)
    rng = random.Random(8)
    base = [[f"w{rng.randrange(500)}" for _ in range(n)] for n in (5, 6, 8, 9, 10, 11, 14, 15, 16, 22, 23, 24, 31, 40)]
    lines = []
    for i in range(400):
        words = list(rng.choice(base))
        for k in range(rng.randrange(1, 5)):
            at = rng.randrange(len(words) + 1)
            words[at : at + rng.randrange(2)] = [f"x{i}.{k}"] * rng.randrange(2)
        lines.append(words)
    want = []
    for i, a in enumerate(lines):
        limits = ((b, 2 if min(len(a), len(b)) >= 10 else 1 if min(len(a), len(b)) >= 6 else 0) for b in lines[:i])
        want.append("" if any(distance(a, b) <= most for b, most in limits) else " ".join(a))
    got = {r["row"]["doc_id"]: r["text"] for r in deduplicated_lines(make_docs([(i, " ".join(x)) for i, x in enumerate(lines)])).collect()}
    assert [got[i] for i in range(len(lines))] == want
