"""Quality rules for documents, with repeated passages found through a suffix array.

Within each text the word positions are sorted by what follows them. The
common prefix of two neighbours in that order is a repeated substring, and the
larger of a position's two is the longest one that starts there. Taken
together these are the maximal repeated substrings; their spans are united,
and a text fails if they cover too much of it or if one is too long.

Many texts are sorted in one pass: a position only ties with others of its own
text, and only ties are sorted on, by twice as many words each time.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.llm.corpus import in_batches, read_corpus_table
from trigon.llm.suffixes import suffix_ranks

MIN_WORDS = 50
#: Most percent of the words that may lie in three-word windows found twice or more.
MAX_REPEAT_PERCENT = 50
#: A repeated substring counts from this many words on.
MIN_SPAN_WORDS = 10
#: Most percent of the words that repeated substrings may cover.
MAX_COVERED_PERCENT = 50
#: Most words that one repeated substring may have.
MAX_SPAN_WORDS = 200
WINDOW = 3

SYMBOLS = "#*$%&|<>"
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered", "longest_repeat")


def longest_repeats(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each position the length of the longest sequence of words that starts there and elsewhere too.

    ``words`` are numbers, different for each text, and ``ends`` holds for
    each position the end of its text.
    """
    n = len(words)
    ranks = suffix_ranks(words, ends)
    suffixes = np.empty(n, np.int64)
    suffixes[ranks[-1] if n else []] = np.arange(n)
    near = np.flatnonzero(ranks[0][suffixes[1:]] == ranks[0][suffixes[:-1]]) if n else np.zeros(0, np.int64)
    one, other = suffixes[near], suffixes[near + 1]
    common = np.zeros(len(near), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = one + common, other + common
        inside = (a < ends[one]) & (b < ends[other])
        a, b = np.minimum(a, n - 1), np.minimum(b, n - 1)
        common += np.where(inside & (ranks[level][a] == ranks[level][b]), 1 << level, 0)
    longest = np.zeros(n, np.int64)
    longest[one] = common
    longest[other] = np.maximum(longest[other], common)
    return longest


def _covered(lengths: np.ndarray) -> np.ndarray:
    """Which positions lie in a span of ``lengths[i]`` positions from ``i`` on."""
    at = np.flatnonzero(lengths)
    change = np.bincount(at, minlength=len(lengths) + 1)
    change = change - np.bincount(at + lengths[at], minlength=len(lengths) + 1)
    return np.cumsum(change)[:-1] > 0


def measure(texts: list[str | None], min_span: int = MIN_SPAN_WORDS) -> pd.DataFrame:
    """The ``FIELDS`` of each text; all 0 for null and blank ones."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    seen: dict[bytes, int] = {}
    number = count()
    codes, out = [], np.zeros((len(texts), len(FIELDS)), np.int64)
    for i, (text, data) in enumerate(zip(texts, raw)):
        words = data.split()
        codes.append(np.fromiter(map(seen.setdefault, words, number), np.int64, len(words)))
        lines = [x for x in data.split(b"\n") if x and not x.isspace()]
        blanks = len(data) - len(data.translate(None, b" \t\n\v\f\r"))
        symbols = len(data) - len(data.translate(None, SYMBOLS.encode()))
        out[i, :4] = len(words), len(text or "") - blanks, symbols, len(lines) - len(set(lines))
    sizes = out[:, 0]
    text_of = np.repeat(np.arange(len(texts)), sizes)
    if len(text_of):
        words = np.concatenate(codes)
        longest = longest_repeats(text_of * (words.max() + 1) + words, np.repeat(np.cumsum(sizes), sizes))
        windows = _covered(np.where(longest >= WINDOW, WINDOW, 0))
        spans = _covered(np.where(longest >= min_span, longest, 0))
        out[:, 4] = np.bincount(text_of[windows], minlength=len(texts))
        out[:, 5] = np.bincount(text_of[spans], minlength=len(texts))
        np.maximum.at(out[:, 6], text_of, longest)
    return pd.DataFrame(out, columns=list(FIELDS))


def text_measures(text: Column, min_span: int = MIN_SPAN_WORDS) -> Column:
    """A struct of the ``FIELDS`` for a text column."""

    @F.pandas_udf(", ".join(f"{f} long" for f in FIELDS))
    def of_batch(texts: pd.Series) -> pd.DataFrame:
        found = [measure(part, min_span) for part in in_batches(texts)]
        return pd.concat(found, ignore_index=True) if found else measure([])

    return of_batch(text)


def judged_documents(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    max_covered_percent: int = MAX_COVERED_PERCENT,
    max_span: int = MAX_SPAN_WORDS,
) -> DataFrame:
    """``(row, measures, base_failed, kept)`` for every row of ``docs``.

    ``row`` holds the document's own columns, whatever they are called. A null
    or blank text has no words and fails. Only the row's own text matters, so
    repeated rows fare alike, and an empty table gives an empty result.
    """
    m = F.col("measures")
    failed = (m.n_words < min_words) | (100 * m.n_repeat_words > max_repeat_percent * m.n_words)
    repetitive = (100 * m.n_covered > max_covered_percent * m.n_words) | (m.longest_repeat > max_span)
    return (
        docs.select(F.struct("*").alias("row"), text_measures(F.col("text")).alias("measures"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~repetitive)
    )


def acceptable_documents(docs: DataFrame, **limits) -> DataFrame:
    """The rows of ``docs`` that pass the rules."""
    return judged_documents(docs, **limits).where("kept").select("row.*")


def quality_rules_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the measures of its text and whether it passes the rules."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judged_documents(docs).select("row.doc_id", "measures.*", "base_failed", "kept")
