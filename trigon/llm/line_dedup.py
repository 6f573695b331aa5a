"""Removing lines that repeat an earlier line of the corpus, exactly or but for a word or two.

Every line that has a word goes if it repeats an earlier one exactly. Lines of
some length also go if they are one edit from an earlier line, and long lines
if they are two edits from another long one.

Short lines are compared as sequences of words. Two different lines are one edit
apart if they agree after one word is left out of either (a replaced word, at
the same place in both) or of the longer one (an inserted word). So every line
emits a hashed key for each way to leave a word out, and lines that meet under
a key are near-duplicates. A key hashes all words that are left and the place
of the edit to 128 bits: equal keys prove that the distance is one, and no
pairs of lines are written out to check it. Under each key only the earliest
line matters, which a minimum finds however many lines meet there.

A long line has many keys, so only lines that can have a partner emit them:
one edit leaves the first or the last half of a line as it is, and a line
whose halves occur nowhere else is done.

Two edits could be at too many places for that. But they leave the first, the
middle or the last part of a line as it is, and long lines seldom share one of
these with a different line. Those that do are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.llm.corpus import BATCH_CHARS, by_columns_of, in_batches, read_corpus_table
from trigon.session import stored

#: Lines of at least this many words are removed if they repeat an earlier one exactly.
MIN_WORDS = 1
#: Lines of at least this many words are also compared with one word changed, added or left out.
MIN_WORDS_NEAR = 6
#: Lines of at least this many words are compared with two such edits.
MIN_WORDS_TWO = 10
#: Lines with a common part that are compared in one task are at most twice as many.
BLOCK_LINES = 500
#: A table of this many candidate lines (16 bytes each) is broadcast; a larger one is joined by shuffle.
BROADCAST_ROWS = 1_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all its bits (the finishing step of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Lines:
    """The words of many lines as hashes, and sums over them that identify whole lines and parts of lines.

    A word counts with its place from the front in one sum and with its place
    from the back in the other, so both sums together identify a sequence.
    """

    def __init__(self, texts: list[str | None], min_words: int):
        seen: dict[bytes, int] = {}
        number = count()
        numbers, self.text, self.line_no, sizes = [], [], [], []
        for i, text in enumerate(texts):
            for n, line in enumerate((text or "").encode("utf-8", "surrogatepass").split(b"\n")):
                words = line.split()
                if len(words) >= min_words:
                    numbers.append(np.fromiter(map(seen.setdefault, words, number), np.int64, len(words)))
                    self.text.append(i)
                    self.line_no.append(n)
                    sizes.append(len(words))
        self.size = np.array(sizes, np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.line = np.repeat(np.arange(len(sizes)), self.size)
        hashes = np.zeros(next(number), np.uint64)
        hashes[np.fromiter(seen.values(), np.int64, len(seen))] = [xxhash.xxh64_intdigest(w) for w in seen]
        self.words = hashes[np.concatenate(numbers)] if numbers else np.zeros(0, np.uint64)
        self.place = np.arange(len(self.words)) - self.start[self.line]

    def terms(self, moved: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """What each word adds to the two sums if it stands ``moved`` places nearer to that end."""
        front = (self.place - moved).astype(np.uint64) * _STEP
        back = (self.size[self.line] - 1 - self.place - moved).astype(np.uint64) * _STEP
        return _mixed(self.words + front), _mixed(~self.words + back)

    def until(self, terms: np.ndarray) -> np.ndarray:
        """Sums of the terms before each place, over all lines; one more than there are words."""
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])


def line_table(texts: list[str | None], min_words: int) -> tuple[Lines, dict[str, np.ndarray]]:
    """Identities ``h1, h2`` of all lines, and the keys of their halves."""
    lines = Lines(texts, min_words)
    front, back = map(lines.until, lines.terms())
    start, end, n = lines.start, lines.start + lines.size, lines.size
    h1, h2 = front[end] - front[start], back[end] - back[start]
    columns = {"h1": h1, "h2": h2}
    for name, size in (("first_half", n // 2), ("first_half_less", (n - 1) // 2)):
        columns[name] = _mixed(front[start + size] - front[start] + size.astype(np.uint64))
    for name, size in (("last_half", (n + 1) // 2), ("last_half_less", n // 2)):
        columns[name] = _mixed(back[end] - back[end - size] - size.astype(np.uint64))
    return lines, {k: v.view(np.int64) for k, v in columns.items()}


def _layout(n: np.ndarray) -> np.ndarray:
    """The length by which lines of ``n`` words are divided, mostly the same for similar ``n``."""
    return np.where(n < 16, n, n - n % 8)


def part_keys(lines: Lines, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines and keys of their parts; long lines that are two edits apart have a key in common.

    The longer of two lines sets the division, so each line is also divided as
    if it had one or two words more. If both outer parts are edited, the middle
    is whole but may be moved by one place, so it is taken at two places.
    """
    front, near, back = lines.until(lines.terms()[0]), lines.until(lines.terms(1)[0]), lines.until(lines.terms()[1])
    long = np.flatnonzero(lines.size >= min_words)
    of, keys = [long[:0]], [np.zeros(0, np.uint64)]
    for more in range(3):
        size = lines.size[long] + more
        new = long if not more else long[_layout(size) != _layout(size - 1)]
        whole = _layout(lines.size[new] + more)
        outer = whole // 3
        middle = whole - 2 * outer - 1
        start, end = lines.start[new], lines.start[new] + lines.size[new]
        at = start + outer
        sums = [front[at] - front[start], back[end] - back[end - outer], front[at + middle] - front[at], near[at + 1 + middle] - near[at + 1]]
        for kind, (total, length) in enumerate(zip(sums, (outer, outer, middle, middle))):
            of.append(new)
            keys.append(_mixed(total + _mixed(length.astype(np.uint64) * np.uint64(4) + np.uint64(min(kind, 2)))))
    return np.concatenate(of), np.concatenate(keys).view(np.int64)


def within(a: list[bytes], b: list[bytes], edits: int) -> bool:
    """Whether at most ``edits`` words replaced, added or left out turn ``a`` into ``b``."""
    if abs(len(a) - len(b)) > edits:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), None)
    if same is None:
        return True
    if not edits:
        return False
    a, b = a[same:], b[same:]
    return within(a[1:], b[1:], edits - 1) or within(a[1:], b, edits - 1) or within(a, b[1:], edits - 1)


def near_an_earlier(texts: Iterable[str]) -> list[bool]:
    """For each line whether it is two edits or less from one before it."""
    lines = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    return [any(within(line, earlier, 2) for earlier in lines[:i]) for i, line in enumerate(lines)]


def edit_keys(lines: Lines) -> dict[str, np.ndarray]:
    """Keys of all lines with each word replaced, with each word left out, and as they are.

    ``role`` tells them apart: 0 replaced, 1 left out, 2 as it is.
    """
    f, b = lines.terms()
    f_near, b_near = lines.terms(1)
    front, back, front_near, back_near = map(lines.until, (f, b, f_near, b_near))
    at = np.arange(len(lines.words))
    start, end = lines.start[lines.line], (lines.start + lines.size)[lines.line]
    all_front, all_back = front[end] - front[start], back[end] - back[start]
    place = _mixed(lines.place.astype(np.uint64) + _STEP)
    # Without word p, later words are one place nearer to the front and earlier ones one nearer to the back.
    less_front = front[at] - front[start] + front_near[end] - front_near[at + 1]
    less_back = back_near[at] - back_near[start] + back[end] - back[at + 1]
    whole = lines.start + lines.size
    parts = [
        (0, lines.line, all_front - f + place, all_back - b + place),
        (1, lines.line, less_front, less_back),
        (2, np.arange(len(lines.size)), front[whole] - front[lines.start], back[whole] - back[lines.start]),
    ]
    return {
        "role": np.concatenate([np.full(len(x), role, np.int8) for role, x, _, _ in parts]),
        "line": np.concatenate([x for _, x, _, _ in parts]),
        "key1": np.concatenate([x for *_, x, _ in parts]).view(np.int64),
        "key2": np.concatenate([x for *_, x in parts]).view(np.int64),
    }


def _per_text(values: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    return np.split(values, bounds[1:-1]) if len(bounds) > 1 else []


def _line_table(text: Column, min_words: int, min_words_two: int) -> Column:
    """Arrays of the lines of a text: number, words, identity and the keys of the halves; and of the parts of long lines."""
    halves = ("first_half", "first_half_less", "last_half", "last_half_less")

    @F.pandas_udf("line_no array<int>, n_words array<long>, " + ", ".join(f"{c} array<long>" for c in ("h1", "h2", *halves, "part", "part_of")))
    def of_batch(batch: pd.Series) -> pd.DataFrame:
        parts = []
        for texts in in_batches(batch):
            lines, columns = line_table(texts, min_words)
            columns = {"line_no": np.array(lines.line_no, np.int32), "n_words": lines.size, **columns}
            bounds = np.searchsorted(np.array(lines.text, np.int64), np.arange(len(texts) + 1))
            arrays = {k: _per_text(v, bounds) for k, v in columns.items()}
            of, part = part_keys(lines, min_words_two)
            order = np.argsort(of, kind="stable")
            bounds = np.searchsorted(of[order], bounds)
            arrays |= {"part": _per_text(part[order], bounds), "part_of": _per_text(columns["h1"][of[order]], bounds)}
            parts.append(pd.DataFrame({k: pd.Series(v, dtype=object) for k, v in arrays.items()}))
        return pd.concat(parts, ignore_index=True)

    return of_batch(text)


def _edit_keys(line: Column) -> Column:
    """The edit keys of a line, as parallel arrays."""

    @F.pandas_udf("role array<tinyint>, key1 array<long>, key2 array<long>")
    def of_batch(batch: pd.Series) -> pd.DataFrame:
        parts = []
        for texts in in_batches(batch, BATCH_CHARS // 4):
            keys = edit_keys(Lines([t.replace("\n", " ") for t in texts], 1))
            order = np.argsort(keys["line"], kind="stable")
            bounds = np.searchsorted(keys.pop("line")[order], np.arange(len(texts) + 1))
            parts.append(pd.DataFrame({k: pd.Series(_per_text(v[order], bounds), dtype=object) for k, v in keys.items()}))
        return pd.concat(parts, ignore_index=True)

    return of_batch(line)


def _candidates(distinct: DataFrame) -> DataFrame:
    """The lines that share a half with another line, and which; no others can be one edit from it."""
    sides = [F.transform(F.array_distinct(F.array(f"{side}_half", f"{side}_half_less")), _on_side(side == "first")) for side in ("first", "last")]
    keys = distinct.select("first", "n_words", F.explode(F.concat(*sides)).alias("s")).select("first", "n_words", "s.*")
    shared = stored(keys.groupBy("front", "half").count().where("count > 1").drop("count"), "shared_halves")
    found = keys.join(shared, ["front", "half"], "left_semi").groupBy("first", "n_words")
    return stored(found.agg(F.bool_or("front").alias("front"), F.bool_or(~F.col("front")).alias("back")), "candidate_lines")


def _on_side(front: bool):
    return lambda half: F.struct(F.lit(front).alias("front"), half.alias("half"))


def _with_text(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with the text of the line at ``first``."""
    places = wanted.groupBy(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash")).agg(
        F.collect_list(F.struct(*wanted.columns)).alias("lines")
    )
    if wanted.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)
    found = docs.join(places, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
    return found.select(F.explode("lines").alias("line"), F.split("text", "\n").alias("all")).select(
        "line.*", F.get("all", F.col("line.first.line_no")).alias("text")
    )


def _near_an_earlier(texts: Column) -> Column:
    """For each line of an array whether it is two edits or less from one before it."""

    @F.pandas_udf("array<boolean>")
    def of_batch(groups: pd.Series) -> pd.Series:
        return groups.map(near_an_earlier)

    return of_batch(texts)


def _two_edits_apart(docs: DataFrame, parts: DataFrame, distinct: DataFrame) -> DataFrame:
    """First places of the long lines that are two edits or less from a long line with an earlier first place.

    ``parts`` has a row ``(part, h1)`` for each part of each long line.
    """
    shared = stored(parts.groupBy("part").agg(F.min("h1").alias("a"), F.max("h1").alias("b")).where("a < b").select("part"), "shared_parts")
    members = stored(parts.join(shared, "part", "left_semi").distinct(), "lines_with_shared_parts")
    wanted = stored(distinct.join(members.select("h1").distinct(), "h1", "left_semi").select("h1", "first"), "lines_to_compare")
    # Rows that repeat id and text would give a line twice.
    texts = stored(_with_text(docs, wanted).dropDuplicates(["first"]), "texts_to_compare")
    # Each two blocks of a part's lines meet.
    blocks = members.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_LINES).cast("int").alias("blocks"))
    spread = members.join(blocks, "part").withColumn("block", F.pmod(F.xxhash64("h1"), "blocks").cast("int"))
    met = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = ["part", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    groups = met.join(texts, "h1").groupBy(*task).agg(F.sort_array(F.collect_list(F.struct("first", "text"))).alias("lines")).where(F.size("lines") > 1)
    compared = groups.select(F.explode(F.arrays_zip(F.col("lines.first").alias("first"), _near_an_earlier(F.col("lines.text")).alias("near"))).alias("l"))
    return compared.select(F.col("l")["first"].alias("first"), F.col("l")["near"].alias("near")).where("near").select("first").distinct()


def _one_edit_apart(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """First places of the lines that are one edit from a line with an earlier first place."""
    arrays = _with_text(docs, _candidates(distinct)).withColumn("keys", _edit_keys(F.col("text")))
    # The keys come in order of the place that is edited, which lies in the half that is not shared.
    n, place = F.col("n_words"), F.pmod("place", "n_words")
    needed = (F.col("k.role") == 2) | (F.col("front") & (place >= F.floor((n - 1) / 2))) | (F.col("back") & (place < F.ceil(n / 2)))
    keys = stored(
        arrays.select("*", F.posexplode(F.arrays_zip("keys.role", "keys.key1", "keys.key2")).alias("place", "k"))
        .where(needed)
        .select("first", "k.*"),
        "edit_keys",
    )
    # Few keys occur twice, which half a key is enough to tell; only those rows are compared by the whole key.
    twice = stored(keys.groupBy("key1").count().where("count > 1").select("key1"), "keys_met_twice")
    met = stored(keys.join(twice, "key1", "left_semi").withColumn("replaced", F.col("role") == 0), "edit_keys_met")
    same_key = ["replaced", "key1", "key2"]
    earliest = met.groupBy(*same_key).agg(
        F.min(F.when(F.col("role") != 1, F.col("first"))).alias("full"), F.min(F.when(F.col("role") == 1, F.col("first"))).alias("less")
    )
    # A line with a word left out is compared with whole lines, and the other way round.
    partner = F.when(F.col("role") == 2, F.col("less")).otherwise(F.col("full"))
    return met.join(earliest, same_key).where(partner < F.col("first")).select("first").distinct()


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, min_words_near: int = MIN_WORDS_NEAR, min_words_two: int = MIN_WORDS_TWO) -> DataFrame:
    """``(doc_id, text_hash, line_no)``: the lines that repeat an earlier one.

    ``docs`` has ``doc_id``, ``text`` and ``text_hash``. Lines come in order
    of ``doc_id`` (null first), then of the hash, then of their place.
    """
    table = stored(docs.select("doc_id", "text_hash", _line_table(F.col("text"), min_words, min_words_two).alias("t")), "line_arrays")
    fields = ("line_no", "n_words", "h1", "h2", "first_half", "first_half_less", "last_half", "last_half_less")
    lines = (
        table.select("doc_id", "text_hash", F.explode(F.arrays_zip(*[F.col(f"t.{f}") for f in fields])).alias("l"))
        .select(F.struct("doc_id", "text_hash", "l.line_no").alias("at"), F.col("l").dropFields("line_no").alias("l"))
        .select("at", "l.*")
    )
    parts = table.select(F.explode(F.arrays_zip("t.part", "t.part_of")).alias("p")).select("p.part", F.col("p.part_of").alias("h1"))
    distinct = stored(
        lines.groupBy("h1", "h2").agg(F.min("at").alias("first"), F.count("*").alias("n"), *[F.max(f).alias(f) for f in fields if f not in ("line_no", "h1", "h2")]),
        "distinct_lines",
    )
    # A line one word longer can still be one edit from a line that is too short for two.
    near = _one_edit_apart(docs, distinct.where(F.col("n_words").between(min_words_near, min_words_two)))
    near = near.union(_two_edits_apart(docs, parts, distinct.where(F.col("n_words") >= min_words_two))).distinct()
    # All places of a line but its first go, and the first too if the line is close to an earlier one.
    repeated = distinct.where("n > 1").select("h1", "h2", "first")
    later = lines.select("at", "h1", "h2").join(repeated, ["h1", "h2"]).where(~F.col("at").eqNullSafe(F.col("first")))
    return later.select("at.*").union(near.select("first.*"))


def deduplicated_lines(docs: DataFrame, min_words: int = MIN_WORDS, min_words_near: int = MIN_WORDS_NEAR, min_words_two: int = MIN_WORDS_TWO) -> DataFrame:
    """``(row, text, n_lines, n_removed)`` for every row of ``docs``.

    ``row`` holds the document's own columns, whatever they are called, and
    ``text`` its lines less those that repeat an earlier line of the corpus.
    A null text stays null and has no lines; a text may be left empty. Rows
    that repeat both id and text count as one document and fare alike.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("hash"))
    plain = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    gone = repeated_lines(plain, min_words, min_words_near, min_words_two).groupBy("doc_id", "text_hash").agg(F.collect_set("line_no").alias("gone"))

    @F.pandas_udf("string")
    def without(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        out = []
        for text, drop in zip(texts, numbers):
            drop = set() if drop is None else set(drop)
            out.append(None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in drop))
        return pd.Series(out, dtype=object)

    text = F.col("row.text")
    joined = keyed.join(gone, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left")
    # Untouched texts don't pass through Python.
    shorter = without(F.when(F.col("gone").isNotNull(), text), F.col("gone"))
    return joined.select(
        "row",
        F.coalesce(shorter, text).alias("text"),
        F.coalesce(F.size(F.split(text, "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
    )


def documents_without_repeated_lines(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` with the shortened texts; ``n_chars`` follows, the other columns stay."""
    return deduplicated_lines(docs, **limits).select("row", "text").select(*by_columns_of(docs))


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many lines it has and loses, with the length and the SHA-256 of what is left."""
    out = deduplicated_lines(read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return out.select(
        "row.doc_id", "n_lines", "n_removed", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("text"), 256).alias("kept_sha256")
    )
