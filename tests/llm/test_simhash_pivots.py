import random

import xxhash
from pyspark.sql import functions as F

from trigon.llm.simhash_pivots import fingerprint_links, near_duplicate_groups, text_fingerprint, without_near_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_the_definition():
    for text in [None, "", " \t\n", "One", "one TWO", "É é\x0bx y z", "a b c d e f g A B C", "x\x1cy z " * 40]:
        assert text_fingerprint(text) == plain_fingerprint(text)


def test_links_match_brute_force(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(20)]
    prints = {c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & (2**64 - 1) for c in centres for _ in range(15)}
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    got = {tuple(sorted(r)) for r in fingerprint_links(spark.createDataFrame([(s,) for s in signed], "fp long")).collect()}
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    assert got == want and want


def test_groups_and_odd_rows(make_docs):
    words = " ".join(f"w{i}" for i in range(400))
    rows = [(5, words), (3, words.upper().replace("W", "w")), (8, words), (8, words), (1, None), (2, ""), (None, " "), (4, "quite another text of its own")]
    docs = make_docs(rows)
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in near_duplicate_groups(docs).collect())
    assert got == [(0, 1), (1, 1), (2, 1), (3, 3), (4, 4), (5, 3), (8, 3), (8, 3)]
    kept = without_near_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4]
    assert kept.columns == docs.columns
    twice = make_docs([(8, words), (8, words), (None, "x y"), (None, "x y")])
    assert without_near_duplicates(twice).select(F.coalesce("doc_id", F.lit(0))).count() == 2
    assert near_duplicate_groups(docs.limit(0)).collect() == [] == without_near_duplicates(docs.limit(0)).collect()
