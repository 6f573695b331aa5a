"""Removing passages that occur more than once in the corpus, through a Burrows-Wheeler transform.

A byte goes if it lies in a string of ``length`` bytes that also starts
somewhere else. To find such strings the corpus is cut into passages that can
be compared apart. Every window of ``length`` bytes is filed under the smallest
hash of the shorter strings in it. Equal windows have equal hashes, and
neighbouring windows mostly share theirs, so a run of them is kept together as
one passage with a single hash.

Passages that occur as a whole more than once are settled by counting. The
others meet those with the same hash: their transform is built, and starting
from single bytes, intervals of suffixes are extended backwards, breadth first.
That finds the common prefixes of neighbouring suffixes by increasing length
and stops at ``length``. Suffixes not told apart by then start the same window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.llm.corpus import read_corpus_table
from trigon.llm.suffixes import suffix_ranks
from trigon.session import stored

LENGTH = 400
#: Bytes of the shorter strings. Windows that share none of these are never compared.
SEED = 200
#: Bytes that one transform covers, unless passages with one hash have more.
BATCH_BYTES = 1_000_000
#: Passages under one hash that are compared in one task. Windows of larger groups are counted one by one instead.
GROUP_PASSAGES = 5_000
#: Places in this many texts are broadcast to fetch their bytes; more are joined by shuffle.
BROADCAST_ROWS = 300_000

_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_BYTES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)


def window_hashes(data: np.ndarray, size: int, base: int = _BASES[0]) -> np.ndarray:
    """A 64-bit hash of each string of ``size`` bytes, by its start."""
    n = len(data) - size + 1
    part, width, power = _BYTES[data], 1, base
    out, done = np.zeros(n, np.uint64), 0
    while True:
        if size & width:
            out = out * np.uint64(power) + part[done : done + n]
            done += width
        if 2 * width > size:
            break
        part = part[:-width] * np.uint64(power) + part[width:]
        width, power = 2 * width, power * power % 2**64
    return out ^ (out >> np.uint64(29))


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each ``size`` values in a row."""
    n, width = len(values) - size + 1, 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:n], values[size - width : size - width + n])


def passages(text: bytes, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """``(group, h1, h2, start, windows, inner)`` of the passages of a text.

    These are its hash, two halves of its identity, its place, how many
    windows it has, and whether these may repeat each other: the smallest hash
    then occurs twice in it.
    """
    if len(text) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int32, np.int32, bool))
    hashes, span = window_hashes(np.frombuffer(text, np.uint8), seed), length - seed
    lowest = _smallest(hashes, span + 1)
    start = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
    windows = np.diff(np.r_[start, len(lowest)])
    whole = b"".join(xxhash.xxh3_128_digest(text[a:b]) for a, b in zip(start.tolist(), (start + windows + length - 1).tolist()))
    identity = np.frombuffer(whole, np.int64).reshape(-1, 2)
    sizes = windows + span
    first = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(start - first, sizes)
    inner = np.add.reduceat(hashes[at] == np.repeat(lowest[start], sizes), first, dtype=np.int64) > 1
    return lowest[start].view(np.int64), identity[:, 0], identity[:, 1], start.astype(np.int32), windows.astype(np.int32), inner


def repeated_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Which positions start a string of ``length`` bytes that also starts elsewhere.

    ``data`` holds byte values plus one, so that a 0 can separate texts;
    strings over a separator don't count.
    """
    codes = np.r_[data + 1, 0].astype(np.int64)  # the end has a symbol of its own, below all others
    n = len(codes)
    tail = np.r_[codes, np.zeros(8, np.int64)]
    packed = tail[:n]
    for i in range(1, 7):  # nine bits for each of seven symbols
        packed = packed << 9 | tail[i : i + n]
    rank = suffix_ranks(packed, np.full(n, n), 7)[-1]
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)

    # Row j of the sorted suffixes is row ``source[j]`` with one more symbol in front.
    symbols = codes[suffixes - 1]
    source = np.argsort(symbols, kind="stable")
    first_of_symbol = np.r_[True, symbols[source[1:]] != symbols[source[:-1]]]
    common = np.full(n + 1, length)
    common[n] = 0
    # Two rows with one symbol in front share one more than what the rows between their sources all share. Where the
    # sources are neighbours, the boundary between them leads to just this one; the others are looked at each time.
    neighbours = np.r_[False, source[1:] == source[:-1] + 1] & ~first_of_symbol
    leads_to = np.full(n, -1)
    leads_to[source[neighbours]] = np.flatnonzero(neighbours)
    apart = np.flatnonzero(~neighbours & ~first_of_symbol)
    found = np.flatnonzero(first_of_symbol)
    common[found] = 0
    for size in range(1, length):
        if not len(found):
            break
        if len(apart) * 20 > n:
            new = np.zeros(n, np.int64)
            new[found] = 1
            before = np.cumsum(new)
            split = before[source[apart]] > before[source[apart - 1]]
        else:
            found.sort()
            split = np.searchsorted(found, source[apart], "right") > np.searchsorted(found, source[apart - 1], "right")
        led = leads_to[found]
        found = np.r_[led[led >= 0], apart[split]]
        apart = apart[~split]
        common[found] = size
    same = common == length
    out = np.zeros(n, bool)
    out[suffixes] = same[:-1] | same[1:]
    separators = np.cumsum(np.r_[0, codes <= 1])
    last = np.minimum(np.arange(n) + length, n)
    return (out & (separators[last] == separators[:-1]))[:-1]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    change = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return change[::2], change[1::2]


def _compared(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """The repeated windows of passages, as ranges of starts in their texts."""
    joined = b"\0".join(rows["bytes"])
    sizes = np.array([len(b) + 1 for b in rows["bytes"]])
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(joined, np.uint8).astype(np.int16) + 1
    data[begins[1:] - 1] = 0
    first, end = _runs(repeated_windows(data, length))
    of = np.searchsorted(begins, first, "right") - 1
    chosen = rows.iloc[of]
    offset = chosen["start"].to_numpy() - begins[of]
    return pd.DataFrame({"t1": chosen["t1"].to_numpy(), "t2": chosen["t2"].to_numpy(), "first": first + offset, "last": end - 1 + offset})


def _compare_sorted(length: int):
    def of_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by group; a group is never divided between two transforms."""
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            groups = rows["group"].to_numpy()
            bounds = np.flatnonzero(groups[1:] != groups[:-1]) + 1
            until = np.r_[0, rows["bytes"].str.len().cumsum()]
            done = 0
            while len(bounds) and bounds[-1] > done:
                later = bounds[bounds > done]
                stop = later[max(0, np.searchsorted(until[later], until[done] + BATCH_BYTES, "right") - 1)]
                yield _compared(rows.iloc[done:stop].reset_index(drop=True), length)
                done = stop
            held = rows.iloc[done:].reset_index(drop=True)
        if held is not None and len(held):
            yield _compared(held, length)

    return of_partition


def _with_bytes(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` passages with their bytes."""
    places = wanted.groupBy("t1", "t2").agg(F.collect_list(F.struct("group", "start", "windows", "size")).alias("places"))
    if wanted.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)
    data = F.encode("text", "UTF-8")
    cut = F.transform("places", lambda p: F.struct(p["group"].alias("group"), p["start"].alias("start"), data.substr(p["start"] + 1, p["size"]).alias("bytes")))
    one_each = texts.join(places, ["t1", "t2"]).select("t1", "t2", F.explode(cut).alias("p")).select("t1", "t2", "p.*")
    return one_each.dropDuplicates(["t1", "t2", "start"])


def _counted_windows(rows: DataFrame, length: int) -> DataFrame:
    """Like :func:`_compared` for groups of any size: every window is counted by its hash."""

    @F.pandas_udf("a array<long>, b array<long>")
    def hashes(data: pd.Series) -> pd.DataFrame:
        arrays = [np.frombuffer(d, np.uint8) for d in data]
        return pd.DataFrame({k: pd.Series([window_hashes(x, length, base).view(np.int64) for x in arrays], dtype=object) for k, base in zip("ab", _BASES)})

    found = rows.select("t1", "t2", "start", hashes("bytes").alias("h")).select("t1", "t2", "start", F.posexplode(F.arrays_zip("h.a", "h.b")).alias("i", "h"))
    windows = stored(found.select("t1", "t2", (F.col("start") + F.col("i")).cast("long").alias("first"), "h.*"), "windows")
    often = stored(windows.groupBy("a", "b").count().where("count > 1").drop("count"), "frequent_windows")
    return windows.join(often, ["a", "b"], "left_semi").select("t1", "t2", "first", F.col("first").alias("last"))


def _cut_text(text: Column, first: Column, last: Column, length: int) -> Column:
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    def of_batch(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        out = []
        for text, begins, ends in zip(texts, firsts, lasts):
            data = (text or "").encode("utf-8", "surrogatepass")
            spans = []
            for begin, end in sorted(zip(begins, ends)) if begins is not None else []:
                if spans and begin <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end + length)
                else:
                    spans.append([begin, end + length])
            edges = [0, *(x for span in spans for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return of_batch(text, first, last)


def without_repeated_passages(docs: DataFrame, length: int = LENGTH, seed: int = SEED, group_passages: int = GROUP_PASSAGES) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` for every row of ``docs``.

    ``kept`` holds the bytes of the text that are left; as a cut can fall
    inside a character, they need not be valid UTF-8. Null texts are read as
    empty. Equal texts of different rows repeat each other, so all of both
    goes if they have ``length`` bytes. Columns other than ``doc_id`` and
    ``text`` are not read.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(1), "text").alias("t2"))
    fields = {"group": "long", "h1": "long", "h2": "long", "start": "int", "windows": "int", "inner": "boolean"}

    @F.pandas_udf(", ".join(f"{k} array<{v}>" for k, v in fields.items()))
    def found(batch: pd.Series) -> pd.DataFrame:
        rows = [passages((t or "").encode("utf-8", "surrogatepass"), length, seed) for t in batch]
        return pd.DataFrame(rows, columns=list(fields), dtype=object)

    arrays = texts.select("t1", "t2", found("text").alias("p"))
    rows = stored(arrays.select("t1", "t2", F.explode(F.arrays_zip(*[f"p.{f}" for f in fields])).alias("p")).select("t1", "t2", "p.*"), "passages")

    identity = ["group", "h1", "h2"]
    shown = F.min(F.struct("t1", "t2", "start", "windows", "inner")).alias("at")
    distinct = rows.groupBy(*identity).agg(F.count("*").alias("n"), shown).select(*identity, "n", "at.*")
    distinct = stored(distinct, "distinct_passages")
    groups = stored(distinct.groupBy("group").agg(F.count("*").alias("members"), F.bool_or("inner").alias("inner")).where("members > 1 or inner").drop("inner"), "passage_groups")
    wanted = stored(
        distinct.join(groups, "group").select("t1", "t2", "group", "start", "windows", (F.col("windows") + length - 1).alias("size"), "members"),
        "compared_passages",
    )
    columns = "t1 long, t2 long, first long, last long"
    small = _with_bytes(texts, wanted.where(F.col("members") <= group_passages)).repartition("group").sortWithinPartitions("group")
    ranges = small.select("group", "t1", "t2", "start", "bytes").mapInPandas(_compare_sorted(length), columns)
    large = wanted.where(F.col("members") > group_passages)
    if not large.isEmpty():
        ranges = ranges.unionByName(_counted_windows(_with_bytes(texts, large), length))

    often = stored(distinct.where("n > 1").select(*identity), "frequent_passages")
    whole = rows.join(often, identity, "left_semi").select("t1", "t2", F.col("start").cast("long").alias("first"), (F.col("start") + F.col("windows") - 1).cast("long").alias("last"))
    spans = whole.unionByName(ranges).distinct().groupBy("t1", "t2").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    cut = texts.join(stored(spans, "repeated_spans"), ["t1", "t2"], "left")
    return cut.select("doc_id", _cut_text(F.col("text"), F.col("spans.first"), F.col("spans.last"), length).alias("c")).select("doc_id", "c.*")


def passage_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how much of it repeats elsewhere, and the SHA-256 of what is left."""
    cut = without_repeated_passages(read_corpus_table(spark, tables_dir, "documents"))
    return cut.withColumn("kept_text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")
