"""SimHash near-duplicates, with a table of distances to reference fingerprints.

Each text gets a 64-bit fingerprint of its word shingles. Two fingerprints
that differ in at most ``d`` bits have almost the same Hamming distance to any
third one: by the triangle inequality their distances to a reference differ by
at most ``d``. So the distances to many references are computed once per
fingerprint, a pair whose largest difference exceeds ``d`` is discarded, and
only the surviving pairs are compared bit by bit.

Pairs are looked up where they can exist at all: of ``d + k`` bit blocks, two
fingerprints within ``d`` bits share at least ``k``, so each fingerprint is
filed under every choice of ``k`` blocks. That is exact and needs no cross
join. Equal fingerprints are one entry, however many texts carry them.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.llm.corpus import read_corpus_table
from trigon.operators.components import connected_components
from trigon.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Blocks of bits that a pair must share.
SHARED_BLOCKS = 4
#: Reference fingerprints: 16, as eight distances fit into one 64-bit column.
REFERENCES = tuple(xxhash.xxh64_intdigest(f"reference {i}") for i in range(16))
#: Shingles counted at a time, which bounds the memory for a very long text.
CHUNK = 200_000


def text_fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes.lower() changes A-Z alone
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - words_per_shingle + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    stops = ends[min(words_per_shingle, len(words)) - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, CHUNK):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at : at + CHUNK], stops[at : at + CHUNK])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as the signed long with the same bits."""

    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, words_per_shingle) for t in texts], np.uint64).view(np.int64))

    return of_batch(text)


def _signed(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def _distance_table(fp: str) -> list[Column]:
    """Distances to the references, eight to a column of 8 bits each."""
    columns = []
    for at in range(0, len(REFERENCES), 8):
        parts = [
            F.shiftleft(F.bit_count(F.col(fp).bitwiseXOR(F.lit(_signed(r)))).cast("long"), 8 * i)
            for i, r in enumerate(REFERENCES[at : at + 8])
        ]
        columns.append(reduce(Column.bitwiseOR, parts).alias(f"near{at // 8}"))
    return columns


def _largest_difference_within(bits: int) -> Column:
    """Whether no distance of ``a`` to a reference differs by more than ``bits`` from that of ``b``."""
    tests = []
    for i in range(len(REFERENCES)):
        one, other = (F.shiftright(F.col(f"{side}.near{i // 8}"), 8 * (i % 8)).bitwiseAND(F.lit(127)) for side in "ab")
        tests.append(F.abs(one - other) <= bits)
    return reduce(Column.__and__, tests)


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(u, v)``: all pairs of different fingerprints ``fp`` that differ in at most ``max_bits`` bits."""
    edges = np.linspace(0, 64, max_bits + SHARED_BLOCKS + 1).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    masks = [_signed(sum(chosen)) for chosen in combinations(blocks, SHARED_BLOCKS)]
    filed = fingerprints.select("fp", *_distance_table("fp")).select(
        "*", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "shared")
    )
    same = (F.col("a.choice") == F.col("b.choice")) & (F.col("a.shared") == F.col("b.shared")) & (F.col("a.fp") < F.col("b.fp"))
    close = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits
    pairs = filed.alias("a").join(filed.alias("b"), same & _largest_difference_within(max_bits) & close)
    return pairs.select(F.col("a.fp").alias("u"), F.col("b.fp").alias("v"))


def _groups(tagged: DataFrame, order: Column, max_bits: int) -> DataFrame:
    """``(fp, first)`` for every fingerprint: the smallest ``order`` in the group of its links."""
    entries = stored(tagged.groupBy("fp").agg(F.min(order).alias("first")), "fingerprints")
    members = connected_components(fingerprint_links(entries.select("fp"), max_bits)).withColumnsRenamed({"id": "fp", "component": "group"})
    grouped = stored(entries.join(members, "fp", "left").withColumn("group", F.coalesce("group", "fp")), "fingerprint_groups")
    firsts = stored(grouped.groupBy("group").agg(F.min("first").alias("first")), "group_firsts")
    return stored(grouped.drop("first").join(firsts, "group").select("fp", "first"), "group_firsts")


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's
    own included; null ids are left out of that minimum, and it is null where
    a group has no other. Null and blank texts have fingerprint 0. Columns
    other than ``doc_id`` and ``text`` are not read.
    """
    tagged = stored(docs.select("doc_id", fingerprint(F.col("text"), words_per_shingle).alias("fp")), "text_fingerprints")
    groups = _groups(tagged, F.col("doc_id"), max_bits)
    return tagged.join(groups, "fp").select("doc_id", "fp", F.col("first").alias("component_id"))


def without_near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` less all but one of each group: the one with the smallest id stays.

    Of rows that repeat an id, the first one read stays; rows without an id
    come after all others.
    """
    tagged = stored(
        docs.select(
            F.struct("*").alias("row"),
            fingerprint(F.col("text"), words_per_shingle).alias("fp"),
            F.monotonically_increasing_id().alias("n"),
        ),
        "tagged_documents",
    )
    order = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("doc_id"), F.col("n"))
    firsts = _groups(tagged, order, max_bits).select(F.col("first.n").alias("n")).distinct()
    return tagged.join(firsts, "n", "left_semi").select("row.*")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its fingerprint in hex and the smallest id of its near-duplicates."""
    groups = near_duplicate_groups(read_corpus_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
