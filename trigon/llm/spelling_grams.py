"""Spelling variants: words that differ by one letter, joined through an index of grams of variable length.

A gram dictionary says which strings of two and three letters are frequent.
From each place of a word (with a mark at both ends) a gram grows while it is
frequent, up to four letters; grams inside another one are left out. Rare
letters so give short grams and frequent ones long grams, and the lists of words
that share a gram stay short.

One edit touches few grams of a word. How many at most follows from where its
grams end, as whether a gram is there depends on the four letters up to its end.
Of two near words, one gram more than that is looked up of each, the rarest
first: the first one that the edit leaves alone is then among them on both
sides. Words that meet in a list, at places that one edit can account for, are
compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.session import stored

#: Letters of a word and its occurrences, at least, and how many times as frequent its form has to be.
MIN_LETTERS, MIN_COUNT, MIN_RATIO = 7, 2, 10
#: Occurrences from which on a gram grows by another letter.
FREQUENT = 500
#: Gram counts are kept in a table of this many hashed places.
PLACES = 1 << 20
#: Rows of a list that one task compares at a time; longer lists are divided into blocks, and each two blocks meet.
BLOCK_ROWS = 50_000
#: Rows, and pairs of rows, that a task holds at a time, and different words counted before they are passed on.
HELD_ROWS, HELD_PAIRS, HELD_WORDS = 200_000, 2_000_000, 300_000
#: Letters of a word that are compared for many pairs at once; longer words are compared one by one.
WIDTH = 64

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def _word_counts(docs: DataFrame, letters: int) -> DataFrame:
    """``(word, n)`` of all words of at least ``letters`` letters, each letter a byte of Latin-1."""
    words_of = re.compile(rb"[a-z\xc0-\xff]{%d,}" % letters).findall

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def sums() -> pa.RecordBatch:
            out = pa.record_batch([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])
            held.clear()
            return out

        for batch in batches:
            for text in batch["text"]:
                held.update(words_of((text.as_py() or "").encode("latin-1", "replace").translate(_LOWER)))
                if len(held) > HELD_WORDS:
                    yield sums()
        yield sums()

    return docs.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _padded(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(at, letters, sizes)``: words of similar length as rows of bytes, with a 1 in front, a 2 behind, and four zeros."""
    sizes = np.array([len(w) + 2 for w in words], np.int64)
    width = 1 << np.ceil(np.log2(sizes)).astype(int)
    for w in np.unique(width) if len(words) else ():
        at = np.flatnonzero(width == w)
        joined = b"".join((b"\1" + words[i] + b"\2").ljust(w + 4, b"\0") for i in at)
        yield at, np.frombuffer(joined, np.uint8).reshape(len(at), w + 4), sizes[at]


def _codes(letters: np.ndarray) -> np.ndarray:
    """The four letters from each place on, as one number."""
    wide = letters.astype(np.int64)
    return wide[:, :-4] << 24 | wide[:, 1:-3] << 16 | wide[:, 2:-2] << 8 | wide[:, 3:-1]


def _place(codes: np.ndarray) -> np.ndarray:
    """Where the counts of grams stand."""
    return ((codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)


def gram_counts(words: DataFrame) -> np.ndarray:
    """How many grams of two to four letters fall on each place of the table."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(PLACES, np.int64)
        for batch in batches:
            for _, letters, sizes in _padded(batch["word"].to_pylist()):
                codes = _codes(letters)
                for size in (2, 3, 4):
                    whole = np.arange(codes.shape[1]) <= sizes[:, None] - size
                    sums += np.bincount(_place(codes[whole] >> 8 * (4 - size) << 8 * (4 - size)), minlength=PLACES)
        at = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(at), pa.array(sums[at])], ["at", "n"])

    # One row for each place of the table at most.
    rows = words.select("word").mapInArrow(counted, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(PLACES, np.int64)
    out[np.asarray(rows["at"], np.int64)] = rows["n"]
    return out


def looked_up_grams(letters: np.ndarray, sizes: np.ndarray, counts: np.ndarray, frequent: int) -> tuple[np.ndarray, ...]:
    """``(row, place, gram)``: the grams of each word that are looked up."""
    codes = _codes(letters)
    at = np.arange(codes.shape[1])
    two, three = codes >> 16 << 16, codes >> 8 << 8
    longer = (counts[_place(two)] > frequent) & (at + 3 <= sizes[:, None])
    longest = longer & (counts[_place(three)] > frequent) & (at + 4 <= sizes[:, None])
    gram = np.where(longest, codes, np.where(longer, three, two))
    end = np.where(at + 2 <= sizes[:, None], at + 2 + longer + longest, 0)
    before = np.maximum.accumulate(np.pad(end, ((0, 0), (1, 0)))[:, :-1], axis=1)
    own = end > before
    # An edit touches the grams that end in one window of four places.
    ends = np.zeros((len(codes), codes.shape[1] + 5), np.int64)
    row, place = np.nonzero(own)
    ends[row, end[row, place]] = 1
    until = np.pad(np.cumsum(ends, axis=1), ((0, 0), (4, 0)))
    touched = (until[:, 4:] - until[:, :-4]).max(1)
    rarity = np.where(own, counts[_place(gram)] << 32 | gram, np.iinfo(np.int64).max)
    order = np.argsort(rarity, axis=1, kind="stable")[:, :5]
    row, nth = np.nonzero(np.arange(order.shape[1]) <= touched[:, None])
    place = order[row, nth]
    there = own[row, place]
    return row[there], place[there], gram[row[there], place[there]]


def _one_edit(a: bytes, b: bytes) -> bool:
    """Whether ``b``, which is as long or a letter longer, differs from ``a`` by one edit."""
    first = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[first + (len(a) == len(b)) :] == b[first + 1 :]


def _near(words: list[bytes], letters: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs differ by one edit; the second words are as long as the first, or a letter longer."""
    out = np.zeros(len(a), bool)
    x, y = letters[a], letters[b]
    other = x != y
    same_size = sizes[a] == sizes[b]
    out[same_size] = other[same_size].sum(1) == 1
    more = np.flatnonzero(~same_size)
    first = other[more].argmax(1)[:, None]
    out[more] = ((x[more, :-1] == y[more, 1:]) | (np.arange(letters.shape[1] - 1) < first)).all(1)
    for i in np.flatnonzero(sizes[b] >= WIDTH):
        out[i] = _one_edit(words[a[i]], words[b[i]])
    return out


def _pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """The near words among rows of whole lists, both ways."""
    words, n = rows["word"].to_pylist(), rows["n"].to_numpy()
    gram, low, high, block, place = (rows[c].to_numpy().astype(np.int64) for c in ("gram", "low", "high", "block", "place"))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    _, task = np.unique(np.column_stack([gram, low, high]), axis=0, return_inverse=True)
    order = np.lexsort((place, sizes, task.ravel()))
    words, n, sizes, place = [words[i] for i in order], n[order], sizes[order], place[order]
    task, block, apart = task.ravel()[order], block[order], (low != high)[order]
    letters = np.frombuffer(b"".join(w[:WIDTH].ljust(WIDTH, b"\0") for w in words), np.uint8).reshape(-1, WIDTH)
    letters = letters[:, : min(WIDTH, int(sizes.max()) + 1)]
    marks = np.zeros(len(words), np.uint64)
    for column in letters.T:
        marks |= np.where(column > 0, np.uint64(1) << (column & 63).astype(np.uint64), np.uint64(0))

    # Near words of one length have the gram at one place. In a word with one letter more it may stand one further.
    span = int(sizes.max()) + 3
    key = (task * span + sizes) * span + place
    every = np.arange(len(key))
    ranges = [(every + 1, np.searchsorted(key, key, "right")), (np.searchsorted(key, key + span, "left"), np.searchsorted(key, key + span + 1, "right"))]
    for start, stop in ranges:
        many = stop - start
        until = np.cumsum(many)
        first = 0
        while first < len(key):
            last = max(first + 1, int(np.searchsorted(until, until[first] - many[first] + HELD_PAIRS, "right")))
            a = np.repeat(every[first:last], many[first:last])
            b = np.arange(len(a)) + np.repeat(start[first:last] - (until[first:last] - many[first:last]) + (until[first] - many[first]), many[first:last])
            first = last
            close = (np.bitwise_count(marks[a] ^ marks[b]) <= 2) & ((block[a] != block[b]) == apart[a])
            a, b = a[close], b[close]
            found = np.concatenate([np.zeros(0, bool), *(_near(words, letters, sizes, a[i : i + 200_000], b[i : i + 200_000]) for i in range(0, len(a), 200_000))])
            a, b = np.r_[a[found], b[found]], np.r_[b[found], a[found]]
            yield pa.record_batch([pa.array([words[i] for i in a], pa.binary()), pa.array([words[i] for i in b], pa.binary()), pa.array(n[b])], ["word", "near", "near_n"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by list; a list is never divided."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < HELD_ROWS:
            continue
        rows = pa.Table.from_batches(held)
        keys = np.column_stack([rows[c].to_numpy() for c in ("gram", "low", "high")])
        last = np.flatnonzero((keys != keys[-1]).any(1))
        whole = int(last[-1]) + 1 if len(last) else 0
        if whole:
            yield from _pairs(rows.slice(0, whole))
        held = rows.slice(whole).to_batches()
    if held:
        yield from _pairs(pa.Table.from_batches(held))


def near_words(words: DataFrame, frequent: int = FREQUENT, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(word, near, near_n)``: each two words of ``(word, n)`` that differ by one letter, both ways.

    A pair can come more than once. Words are bytes of Latin-1, six at least.
    """
    shared = words.sparkSession.sparkContext.broadcast(gram_counts(words))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            for at, letters, sizes in _padded(batch["word"].to_pylist()):
                row, place, gram = looked_up_grams(letters, sizes, counts, frequent)
                own = batch.take(pa.array(at[row]))
                blocks = 1 + counts[_place(gram)] // block_rows
                yield pa.record_batch([pa.array(gram), pa.array(place), pa.array(blocks), own["word"], own["n"]], ["gram", "place", "blocks", "word", "n"])

    lists = words.select("word", "n").mapInArrow(listed, "gram long, place long, blocks long, word binary, n long")
    spread = lists.withColumn("block", F.pmod(F.xxhash64("word"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = ["gram", "low", "high"]
    met = spread.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    met = met.select(*task, "block", "place", "word", "n").repartition(*task).sortWithinPartitions(*task)
    return met.mapInArrow(_compared, "word binary, near binary, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of ``(word, form)`` lead. Forms get ever more frequent, so there are no circles."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, letters: int = MIN_LETTERS, count: int = MIN_COUNT, ratio: int = MIN_RATIO, frequent: int = FREQUENT, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of the texts of ``docs``.

    Words are runs of Latin letters, A to Z in lower case, with at least
    ``letters`` letters (six or more) and ``count`` occurrences, ``n``. A word
    has ``n_near`` near words, one letter added, dropped or replaced. The most
    frequent of them, of equals the first in the order of code points, is its
    form if it occurs at least ``ratio`` times as often; else ``form`` and
    ``form_n`` are null. ``root`` is where a chain of forms ends, or the word
    itself. Null texts have no words, repeated rows count again, and other
    columns than ``text`` are not read.
    """
    if letters < 6:
        raise ValueError("words of fewer than six letters may have no gram that an edit leaves alone")
    words = stored(_word_counts(docs, letters).where(F.col("n") >= count), "spelled_words")
    near = near_words(words, frequent, block_rows).groupBy("word").agg(F.collect_set(F.struct((-F.col("near_n")).alias("less"), "near")).alias("near"))
    best = F.array_min("near")
    both = words.join(near, "word", "left").select("word", "n", F.coalesce(F.size("near"), F.lit(0)).cast("long").alias("n_near"), best["near"].alias("best"), (-best["less"]).alias("best_n"))
    chosen = F.col("best_n") >= ratio * F.col("n")
    formed = stored(both.select("word", "n", "n_near", F.when(chosen, F.col("best")).alias("form"), F.when(chosen, F.col("best_n")).alias("form_n")), "word_forms")
    out = formed.join(_roots(formed.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
    return out.select(*[F.decode(c, "ISO-8859-1").alias(c) for c in ("word", "form", "root")], "n", "n_near", "form_n")
