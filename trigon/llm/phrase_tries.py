"""Phrases whose words stand together far more often than by chance, for each language.

Words that are frequent get numbers, and texts become arrays of them. A phrase
can only be frequent if the phrases without its first and without its last word
are, so longer ones are sought a word at a time: the frequent phrases so far are
broadcast as a double-array trie, all places of a text move through it at the
same time, and where a place and the next one both end in a phrase, the phrase
with one more word is counted. Tasks return sums, which Spark adds up.

Broadcasts have a bound. With more phrases than it allows, each pass takes
those that begin with one share of the word pairs; more words than it allows
get their numbers by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trigon.llm.corpus import read_corpus_table
from trigon.session import stored

#: Occurrences that make a phrase a candidate, and the words it has at most.
MIN_COUNT, MOST_WORDS = 100, 5
#: Phrases returned for each language.
TOP = 2000
NO_LANGUAGE = "und"
#: Words and phrases that are broadcast at most.
BROADCAST_WORDS, BROADCAST_PHRASES = 1_000_000, 2_000_000
#: Different words, and places in texts, that a task holds before it passes on their counts.
HELD_WORDS, HELD_PLACES = 300_000, 2_000_000
#: Places of a trie that are searched for room at a time.
WINDOW = 4096

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_BREAKS + bytes(range(65, 91)), b"." * len(_BREAKS) + bytes(range(97, 123)))


def tokens(text: bytes | None) -> list[bytes]:
    """The words of a text in lower case (A to Z only), and a full stop for each mark or line end that parts phrases."""
    return (text or b"").translate(_PLAIN).replace(b".", b" . ").split()


class Trie:
    """A double-array trie: the child of ``node`` by ``symbol`` is ``base[node] + symbol`` if ``parent`` names ``node`` there.

    ``phrases`` holds the numbers of their words, from 1, in rows filled with
    0. A word is two symbols, so that children stand close together. Node 0 is
    the root, and ``phrase`` has the place in ``phrases`` of what ends at a node.
    """

    def __init__(self, phrases: np.ndarray):
        self.base, self.parent, self.phrase = (np.full(2 * WINDOW, fill) for fill in (0, -1, -1))
        self.low = self.end = 1
        node = np.zeros(len(phrases), np.int64)
        for word in phrases.T:
            rows = np.flatnonzero(word > 0)
            for symbol in self.symbols(word[rows]):
                pairs, place = np.unique(node[rows] << 32 | symbol, return_inverse=True)
                node[rows] = self._add(pairs >> 32, pairs & 0xFFFFFFFF)[place]
        self.phrase[node[(phrases > 0).any(1)]] = np.flatnonzero((phrases > 0).any(1))

    @staticmethod
    def symbols(word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (word >> 8) + 1, (word & 255) + 1

    def _add(self, above: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """New nodes, given in the order of the nodes above them; those with siblings are placed first."""
        first = np.flatnonzero(np.r_[True, above[1:] != above[:-1]][: len(above)])
        sizes = np.diff(np.r_[first, len(above)])
        node = np.empty(len(above), np.int64)
        for at in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            family = slice(first[at], first[at] + sizes[at])
            offsets = symbols[family] - symbols[first[at]]
            node[family] = self._room(offsets) + offsets
            self.parent[node[family]] = above[family]
        single = first[sizes == 1]
        free = np.flatnonzero(self.parent[1 : self.end] < 0)[: len(single)] + 1
        node[single] = np.r_[free, self.end + np.arange(len(single) - len(free))]
        self._grow(int(node.max(initial=0)) + 1)
        self.parent[node[single]] = above[single]
        self.base[above] = node - symbols
        return node

    def _room(self, offsets: np.ndarray) -> int:
        """A place from which all ``offsets`` are free."""
        free = np.flatnonzero(self.parent[self.low : min(self.end, self.low + WINDOW)] < 0) + self.low
        tried = free[: 8 + 20_000 // len(offsets)]
        fits = (self.parent[np.minimum(tried[:, None] + offsets, len(self.parent) - 1)] < 0).all(1)
        if len(free) < WINDOW // 10 and self.end > self.low + WINDOW:
            self.low += WINDOW // 2  # what is left there suits nodes without siblings
        start = int(tried[fits.argmax()]) if fits.any() else self.end
        self._grow(start + int(offsets[-1]) + 1)
        return start

    def _grow(self, end: int) -> None:
        """Let the used part reach to ``end``, and keep room behind it."""
        self.end = max(self.end, end)
        if self.end + 2 * WINDOW > len(self.parent):
            more = self.end + 2 * WINDOW
            self.base, self.parent, self.phrase = (np.r_[x, np.full(more, fill)] for x, fill in ((self.base, 0), (self.parent, -1), (self.phrase, -1)))

    def step(self, node: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The node that each node leads to by a word; -1 where there is none."""
        there = (node >= 0) & (word > 0)
        for symbol in self.symbols(word):
            child = np.where(there, self.base[node] + symbol, 0)
            there &= (child > 0) & (child < len(self.parent))
            child = np.where(there, child, 0)
            there &= self.parent[child] == node
            node = np.where(there, child, -1)
        return node

    def walk(self, words: np.ndarray) -> np.ndarray:
        """The node that each row of words leads to."""
        node = np.zeros(len(words), np.int64)
        for column in words.T:
            node = self.step(node, column)
        return node


def _word_counts(docs: DataFrame) -> DataFrame:
    """``(lang, word, n)`` of all words; ``word`` in UTF-8."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}

        def sums() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                counts.pop(b".", None)
                yield pa.record_batch([pa.array([lang] * len(counts)), pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["lang", "word", "n"])
            held.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                held.setdefault(lang, Counter()).update(tokens(text.as_py()))
                if len(held[lang]) > HELD_WORDS:
                    yield from sums()
        yield from sums()

    return docs.mapInArrow(counted, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _numbered(words: DataFrame) -> DataFrame:
    """Add ``id``, different for each row and from 1 on; frequent words get small ones."""
    bucket = F.pmod(F.xxhash64("lang", "word"), F.lit(64))
    rank = F.row_number().over(Window.partitionBy(bucket).orderBy(F.desc("n"), "lang", "word"))
    return words.withColumn("id", (rank * 64 + bucket).cast("int"))


def _encoded(docs: DataFrame, words: DataFrame, most: int) -> DataFrame:
    """``ids`` of the words of each text, 0 for rare words and for the ends of pieces."""
    if words.count() > most:
        split = F.arrow_udf(lambda texts: pa.array([tokens(t.as_py()) for t in texts], pa.list_(pa.binary())), "array<binary>")
        rows = stored(docs.select("lang", split("text").alias("t"), F.monotonically_increasing_id().alias("row")), "split_texts")
        places = rows.select("lang", "row", F.posexplode("t").alias("at", "word")).join(words.select("lang", "word", "id"), ["lang", "word"], "left")
        found = places.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("id", F.lit(0)).alias("id")))).alias("w"))
        return found.select(F.col("w.id").alias("ids"))
    table: dict[str, dict[bytes, int]] = {}
    for row in words.select("lang", "word", "id").toLocalIterator():
        table.setdefault(row.lang, {})[bytes(row.word)] = row.id
    known = docs.sparkSession.sparkContext.broadcast(table)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                number = known.value.get(lang, {}).get
                found.append(np.array([number(t, 0) for t in tokens(text.as_py())], np.int32))
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.record_batch([pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *found]))], ["ids"])

    return docs.mapInArrow(numbered, "ids array<int>")


def _in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The texts of a task behind each other, a 0 after each."""
    held, size = [], 0
    for batch in batches:
        for ids in batch["ids"]:
            held += [ids.values.to_numpy(), np.zeros(1, np.int32)]
            size += len(held[-2]) + 1
            if size > HELD_PLACES:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def _extended(texts: DataFrame, phrases: np.ndarray | None, length: int, whole: bool, min_count: int) -> DataFrame:
    """``(phrase, word, n)``: frequent phrases of ``length`` words, as the place of their beginning in ``phrases`` and their last word.

    Without phrases, single words are beginnings under their own numbers.
    ``whole`` says that all frequent phrases are there, so that those without
    the first word can be looked up as well.
    """
    shared = texts.sparkSession.sparkContext.broadcast(None if phrases is None else Trie(phrases))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        for ids in _in_chunks(batches):
            ids = np.r_[ids, np.zeros(length, np.int32)].astype(np.int64)
            n = len(ids) - length
            if trie is None:
                begin = ids[: n + 1]
                good = begin > 0
            else:
                node = np.zeros(n + 1, np.int64)
                for at in range(length - 1):
                    node = trie.step(node, ids[at : at + n + 1])
                good = node >= 0
                begin = trie.phrase[node]
            last = ids[length - 1 : length - 1 + n]
            safe = good[:-1] & (good[1:] if whole else last > 0)
            found, counts = np.unique(begin[:-1][safe] << 32 | last[safe], return_counts=True)
            yield pa.record_batch([pa.array(found), pa.array(counts)], ["key", "n"])

    sums = texts.mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return stored(sums.select(F.shiftright("key", 32).alias("phrase"), F.col("key").bitwiseAND(2**32 - 1).alias("word"), "n"), "longer_phrases")


def _longer_phrases(texts: DataFrame, pairs: pa.Table, whole: bool, min_count: int, most_words: int, most_phrases: int) -> pa.Table | None:
    """``(ids, n)`` of the given word pairs and all frequent phrases that begin with one; none if that is over the bound."""
    found = np.column_stack([pairs["phrase"], pairs["word"]]).astype(np.int64).reshape(-1, 2)
    table, counts = np.pad(found, ((0, 0), (0, most_words - 2))), np.asarray(pairs["n"], np.int64)
    for length in range(3, most_words + 1):
        longer = _extended(texts, table, length, whole, min_count)
        if longer.count() + len(table) > 2 * most_phrases and len(found) > 1:
            return None
        rows = longer.toArrow()
        new = table[np.asarray(rows["phrase"], np.int64)]
        new[:, length - 1] = rows["word"]
        table, counts = np.vstack([table, new]), np.r_[counts, rows["n"]]
    offsets = np.r_[0, np.cumsum((table > 0).sum(1))].astype(np.int32)
    return pa.table({"ids": pa.ListArray.from_arrays(offsets, table[table > 0].astype(np.int32)), "n": pa.array(counts, pa.int64())})


def _phrase_counts(texts: DataFrame, min_count: int, most_words: int, most_phrases: int) -> DataFrame:
    """``(ids, n)`` of all frequent phrases of two words and more."""
    pairs = _extended(texts, None, 2, True, min_count)
    parts = 1 + pairs.count() // most_phrases
    todo, done = [(part, parts) for part in range(parts)], []
    while todo:
        part, of = todo.pop()
        own = pairs.where(F.pmod(F.xxhash64("phrase", "word"), F.lit(of)) == part).toArrow()
        found = _longer_phrases(texts, own, of == 1, min_count, most_words, most_phrases)
        if found is None:
            todo += [(part, 2 * of), (part + of, 2 * of)]
        else:
            done.append(stored(texts.sparkSession.createDataFrame(found, "ids array<int>, n long"), "phrase_counts"))
    return reduce(DataFrame.unionByName, done)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, most_words: int = MOST_WORDS, top: int = TOP, broadcast_words: int = BROADCAST_WORDS, broadcast_phrases: int = BROADCAST_PHRASES) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language.

    ``docs`` has ``lang`` and ``text``; other columns are not read. A phrase
    has two words at least, lies between two marks or line ends, and occurs
    ``a`` times, ``min_count`` at least. Of its cuts into two parts, which
    occur ``l`` and ``r`` times, the one counts that chance explains best:
    ``score`` is a thousand times the ratio of ``a`` to the number expected
    among ``n`` words, rounded down. Phrases that only occur inside one longer
    phrase are left out. Null texts are empty, rows without a language share
    one of their own, repeated rows count again, and an empty table has no
    phrases.
    """
    rows = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))
    every = stored(_word_counts(rows), "word_counts")
    totals = every.groupBy("lang").agg(F.sum("n").alias("total"))
    words = stored(_numbered(every.where(F.col("n") >= min_count)), "frequent_words")
    texts = stored(_encoded(rows, words, broadcast_words), "encoded_texts")
    phrases = _phrase_counts(texts, min_count, most_words, broadcast_phrases)
    known = stored(phrases.unionByName(words.select(F.array("id").alias("ids"), "n")), "counted_phrases")

    cut = phrases.select("ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cut = cut.select("ids", "a", "k", F.slice("ids", F.lit(1), F.col("k")).alias("left"), F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k")).alias("right"))
    cut = cut.join(known.toDF("left", "l"), "left").join(known.toDF("right", "r"), "right")
    cut = cut.join(words.select(F.array("id").alias("word"), "lang"), F.slice("ids", 1, 1) == F.col("word")).join(totals, "lang")
    # Decimal numbers hold the products exactly.
    score = F.expr("(CAST(a AS DECIMAL(13, 0)) * CAST(total AS DECIMAL(16, 0)) * 1000) div (CAST(l AS DECIMAL(13, 0)) * CAST(r AS DECIMAL(13, 0)))")
    scored = cut.groupBy("lang", "ids", "a", F.col("total").alias("n")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    starts = F.sequence(F.lit(1), F.size("ids") - 1)
    inner = F.flatten(F.transform(starts, lambda s: F.transform(F.sequence(F.lit(2), F.size("ids") - s + 1), lambda k: F.slice("ids", s, k))))
    inside = phrases.where(F.size("ids") > 2).select(F.explode(inner).alias("part"), F.size("ids").alias("size"), F.col("n").alias("a"))
    inside = inside.where(F.size("part") < F.col("size")).select(F.col("part").alias("ids"), "a").distinct()
    left = stored(scored.join(inside, ["ids", "a"], "left_anti"), "scored_phrases")

    spelled = left.select("ids", F.posexplode("ids").alias("at", "id")).join(words.select("id", F.col("word").cast("string").alias("word")), "id")
    names = spelled.groupBy("ids").agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase"))
    ranked = left.join(names, "ids").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each share first, so that no task ranks all phrases of a language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = ranked.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(read_corpus_table(spark, tables_dir, "documents"))
