"""Exact token counts of every prefix of a text, without encoding it again for each.

For SentencePiece models of the BPE kind. Two facts make one pass enough. The
encoding of a text without its last token is the encoding of what that token
leaves. And a row of tokens is an encoding if every two neighbours are one. So
the last token of a prefix is the one piece at its end that may follow the last
token of what is left, and the prefix has one token more than that.

The counts answer how many tokens a cut text has, and where to cut it for a
budget. A count can fall as a text grows, as further letters may join tokens.
"""

from __future__ import annotations

from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.functions.text import col_of
from trigon.llm.corpus import in_batches, read_corpus_table
from trigon.llm.sentence_pieces import BPE, BYTE, MARKER, NORMAL, USER_DEFINED, Model, PieceTokenizer, default_model, parse_model

TOKEN_LIMIT = 4096
#: Characters of text that a worker holds at a time.
HELD_CHARS = 500_000
#: A worker forgets the words it has counted once they are more than this.
KNOWN_UNITS = 1_000_000


class PrefixCounter:
    """Counts the tokens of all prefixes of a text under a BPE model."""

    def __init__(self, model: Model):
        if model.model_type != BPE or model.precompiled_charsmap or model.remove_extra_whitespaces:
            raise ValueError("prefixes can only be counted under BPE models that leave texts as they are")
        if any(kind == USER_DEFINED for *_, kind in model.pieces):
            raise ValueError("models with user-defined symbols are not supported")
        scores = {piece: score for piece, score, kind in model.pieces if kind == NORMAL}
        self.ranks = {piece: -score for piece, score in scores.items()}
        self.has_bytes = any(kind == BYTE for *_, kind in model.pieces)
        tokenizer = PieceTokenizer(model)
        self.normalise, self.units, self.extra = tokenizer.normalise, tokenizer.units, len(tokenizer.prefix)
        # The two parts that join last into each piece; pieces that no text is encoded as have none.
        self.parts = {piece: parts for piece in scores if (parts := self._last_parts(piece))}
        # Sizes of pieces by their last two letters, the longest first.
        sizes: dict[str, set[int]] = {}
        for piece in self.parts:
            sizes.setdefault(piece[-2:], set()).add(len(piece))
        self.sizes = {end: sorted(of_end, reverse=True) for end, of_end in sizes.items()}
        self.totals: dict[str, int] = {}

    def _last_parts(self, piece: str) -> tuple[str, str] | None:
        """Join the letters of a piece as encoding does: the best neighbours first, and of equals the leftmost."""
        symbols = list(piece)
        while len(symbols) > 1:
            ranks = [self.ranks.get(a + b, np.inf) for a, b in zip(symbols, symbols[1:])]
            best = min(ranks)
            if best == np.inf:
                return None
            if len(symbols) == 2:
                return symbols[0], symbols[1]
            at = ranks.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return None

    def _may_follow(self, token: str, before: str) -> bool:
        """Whether the two tokens stay apart when their text is encoded.

        The joins that made them are undone, the latest first. At no point may
        the neighbours at the seam have a better join than the one that took
        place next.
        """
        ranks, parts, limit, or_equal = self.ranks, self.parts, np.inf, False
        while True:
            joined = ranks.get(before + token)
            if joined is not None and (joined < limit or or_equal and joined == limit):
                return False
            left, right = parts.get(before), parts.get(token)
            if left and (not right or ranks[before] > ranks[token]):
                limit, or_equal, before = ranks[before], False, left[1]
            elif right:
                # What lies further left joins first among equals, and the seam is left of this join.
                limit, or_equal, token = ranks[token], True, right[0]
            else:
                return True

    def _counted(self, unit: str, counts: list[int], last: list[str]) -> None:
        """Go on with the counts of ``unit`` where the lists, which begin with its empty prefix, end."""
        parts, sizes = self.parts, self.sizes
        for end in range(len(counts), len(unit) + 1):
            for size in sizes.get(unit[max(0, end - 2) : end], ()):
                start = end - size
                if start >= 0 and (token := unit[start:end]) in parts and (not start or self._may_follow(token, last[start])):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
            else:
                # A single character. Those that the model lacks are written as their bytes.
                token = unit[end - 1]
                counts.append(counts[-1] + (len(token.encode()) if self.has_bytes and token not in self.ranks else 1))
                last.append(token)

    def _learn(self, units: list[str]) -> None:
        """Remember the totals of new units. In sorted order, each goes on from what it shares with the one before."""
        counts, last, before = [0], [""], ""
        for unit in sorted(units):
            shared = len(commonprefix((before, unit)))
            del counts[shared + 1 :], last[shared + 1 :]
            self._counted(unit, counts, last)
            self.totals[unit], before = counts[-1], unit

    def unit_counts(self, texts: list[str]) -> list[tuple[list[str], np.ndarray]]:
        """The units of each text, which no token crosses, and how many tokens each has."""
        units = [self.units(self.normalise(text)) for text in texts]
        if len(self.totals) > KNOWN_UNITS:
            self.totals.clear()
        self._learn(list({u for of_text in units for u in of_text if u not in self.totals}))
        return [(x, np.fromiter(map(self.totals.__getitem__, x), np.int64, len(x))) for x in units]

    def within_unit(self, unit: str) -> np.ndarray:
        """The number of tokens of each prefix of a unit, the empty one first."""
        counts: list[int] = [0]
        self._counted(unit, counts, [""])
        return np.array(counts)

    def prefix_counts(self, text: str) -> np.ndarray:
        """The number of tokens of ``text[:i]`` for each ``i`` from 0 to its length."""
        ((units, sizes),) = self.unit_counts([text])
        before = np.cumsum(sizes) - sizes
        parts = [self.within_unit(unit)[1:] + b for unit, b in zip(units, before)]
        # The marker that is put in front of the text belongs to its first character.
        return np.concatenate([[0], *parts])[self.extra if text else 0 :] * (np.arange(len(text) + 1) > 0)

    def fitting(self, units: list[str], sizes: np.ndarray, limit: int) -> int:
        """Characters of the longest prefix with at most ``limit`` tokens."""
        ends = np.cumsum(sizes)
        if not len(units) or ends[-1] <= limit:
            return max(0, sum(map(len, units)) - self.extra)
        # Every unit has a token, so no prefix that goes beyond the first unit to end over the limit fits.
        over = int(np.searchsorted(ends, limit, "right"))
        inside = self.within_unit(units[over]) + (ends[over] - sizes[over])
        return max(0, sum(map(len, units[:over])) + int(np.flatnonzero(inside <= limit)[-1]) - self.extra)


@lru_cache(maxsize=4)
def counter_of(data: bytes) -> PrefixCounter:
    """The counter of a model file; a worker builds it once."""
    return PrefixCounter(parse_model(data))


def _model_data(model_path: str | None) -> bytes:
    with open(model_path or default_model(), "rb") as file:
        return file.read()


def with_token_counts(docs: DataFrame, model_path: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``(row, tokens)`` for every row of ``docs``: its own columns, and two figures of its whole text.

    ``tokens.n_tokens`` counts its tokens, and ``tokens.fitting_chars`` the
    characters of its longest prefix with at most ``limit`` of them. A null
    text counts as an empty one. Repeated rows stay. Columns other than
    ``text`` are only passed on. Without a path, the model is the one that
    :func:`trigon.llm.sentence_pieces.default_model` names.
    """
    data = _model_data(model_path)

    @F.arrow_udf("n_tokens long, fitting_chars long")
    def counted(texts: pa.Array) -> pa.Array:
        counter, totals, fitting = counter_of(data), [], []
        for at in range(0, len(texts), 1000):
            for part in in_batches(texts[at : at + 1000].to_pylist(), HELD_CHARS):
                for units, sizes in counter.unit_counts([t or "" for t in part]):
                    totals.append(int(sizes.sum()))
                    fitting.append(counter.fitting(units, sizes, limit))
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(fitting, pa.int64())], ["n_tokens", "fitting_chars"])

    return docs.select(F.struct("*").alias("row"), counted(F.col("text")).alias("tokens"))


def with_prefix_counts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``(row, prefix_tokens)``: the token counts of all prefixes of each text, to be stored and asked later.

    Element ``i``, from 0, belongs to the first ``i`` characters. A null text
    has the counts of an empty one.
    """
    data = _model_data(model_path)

    @F.pandas_udf("array<int>")
    def counts(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: counter_of(data).prefix_counts(t or "").astype(np.int32))

    return docs.select(F.struct("*").alias("row"), counts(F.col("text")).alias("prefix_tokens"))


def fitting_chars(prefix_tokens: Column | str, budget: Column | int) -> Column:
    """Characters of the longest prefix within ``budget`` tokens, from stored counts."""
    most = budget if isinstance(budget, Column) else F.lit(budget)
    return F.array_max(F.transform(col_of(prefix_tokens), lambda n, i: F.when(n <= most, i)))


def token_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its bytes and tokens, whether it is over the limit, and how much of it fits."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs).select(
        "row.doc_id",
        F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
        "tokens.n_tokens",
        (F.col("tokens.n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        "tokens.fitting_chars",
    )
