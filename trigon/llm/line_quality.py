"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own features and those of the
lines beside it, and neighbouring labels influence each other. The forward and
backward passes give the probability that each line is good; weighted by the
lengths of the lines these make the score of the document.

The weights are learned from labelled documents, whose lines all carry the
document's label. A bounded sample is enough for the few weights there are;
scoring reads every line of every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.llm.corpus import in_batches, read_corpus_table

#: Labelled documents to learn from, at most.
TRAINING_DOCUMENTS = 4000
#: Longer documents are cut into chains of this many lines for learning.
CHAIN_LINES = 64
STEPS = 300
PENALTY = 1e-3

_SYMBOLS = b"#*$%&|<>@~^_=+{}[]\\/"
_DIGITS = b"0123456789"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STOPS = b".,;:!?"
N_FEATURES = 9


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths of the lines that have words; a text without any counts as one blank line."""
    seen: set[bytes] = set()
    rows, sizes = [], []
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        words = line.split()
        if words:
            size, n = len(line), len(words)
            share = [(size - len(line.translate(None, chars))) / size for chars in (_SYMBOLS, _DIGITS, _CAPITALS, _STOPS)]
            twice = sum(map(eq, words, words[1:])) / n
            rows.append([*share, 1 - len(set(words)) / n, twice, np.log1p(size), size / n, line in seen])
            sizes.append(size)
            seen.add(line)
    return np.array(rows or [[0.0] * N_FEATURES], float), np.array(sizes or [1], float)


@dataclass(frozen=True)
class LineModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    #: What each pair of neighbouring labels adds, by label before and after.
    moves: np.ndarray

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Features of each line, of the one before and the one after, and a constant."""
        own = (features - self.mean) / self.spread
        edge = np.zeros((1, own.shape[1]))
        return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), np.ones((len(own), 1))])


def _padded(chains: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The chains side by side, ``(place, chain, ...)``, and which places are filled."""
    sizes = np.array([len(c) for c in chains])
    filled = np.arange(sizes.max())[:, None] < sizes
    out = np.zeros((*filled.shape, *chains[0].shape[1:]))
    for i, chain in enumerate(chains):
        out[: len(chain), i] = chain
    return out, filled


def marginals(good: np.ndarray, filled: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``good`` is what the label good adds at each place over the label bad.
    Returns the probability of good at each place and the expected number of
    each pair of neighbouring labels over all chains.
    """
    local = np.stack([np.zeros_like(good), good], -1)
    before, after = np.zeros_like(local), np.zeros_like(local)
    before[0] = local[0]
    for t in range(1, len(good)):
        step = np.logaddexp(before[t - 1, :, :1] + moves[0], before[t - 1, :, 1:] + moves[1]) + local[t]
        before[t] = np.where(filled[t, :, None], step, before[t - 1])
    for t in range(len(good) - 2, -1, -1):
        ahead = after[t + 1] + local[t + 1]
        step = np.logaddexp(ahead[:, :1] + moves[:, 0], ahead[:, 1:] + moves[:, 1])
        after[t] = np.where(filled[t + 1, :, None], step, 0.0)
    both = before + after
    total = np.logaddexp(both[..., 0], both[..., 1])
    pairs = before[:-1, :, :, None] + moves + (local + after)[1:, :, None, :]
    shares = np.exp(pairs - total[1:, :, None, None]) * filled[1:, :, None, None]
    return np.exp(both[..., 1] - total), shares.sum((0, 1))


def fit(documents: list[tuple[np.ndarray, int]]) -> LineModel:
    """Learn from ``(features, label)`` by gradient ascent on the likelihood of the labels."""
    lines = np.vstack([f for f, _ in documents])
    model = LineModel(lines.mean(0), lines.std(0) + 1e-6, np.zeros(3 * N_FEATURES + 1), np.zeros((2, 2)))
    chains, labels = [], []
    for features, label in documents:
        inputs = model.inputs(features)
        for at in range(0, len(inputs), CHAIN_LINES):
            chains.append(inputs[at : at + CHAIN_LINES])
            labels.append(label)
    x, filled = _padded(chains)
    is_good = np.array(labels, float) * filled
    n_pairs = filled[1:].sum(0)
    told = np.diag([(n_pairs * (1 - np.array(labels))).sum(), (n_pairs * np.array(labels)).sum()]).astype(float)

    theta = np.zeros(len(model.weights) + 4)
    speed, size = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        weights, moves = theta[:-4], theta[-4:].reshape(2, 2)
        p, pairs = marginals(x @ weights, filled, moves)
        slope = np.concatenate([np.tensordot((is_good - p * filled), x, 2), (told - pairs).ravel()]) / filled.sum() - PENALTY * theta
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        theta = theta + 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-9)
    return LineModel(model.mean, model.spread, theta[:-4], theta[-4:].reshape(2, 2))


def score_texts(texts: list[str | None], model: LineModel) -> np.ndarray:
    """For each text the probability of its lines to be good, weighted by their lengths."""
    found = [line_features(t) for t in texts]
    scores = np.zeros(len(texts))
    # Chains of similar length go together, so that little space is padding.
    sizes = np.array([len(f).bit_length() for f, _ in found], int)
    for size in np.unique(sizes):
        group = np.flatnonzero(sizes == size)
        good, filled = _padded([model.inputs(found[i][0]) @ model.weights for i in group])
        p, _ = marginals(good, filled, model.moves)
        for k, i in enumerate(group):
            scores[i] = np.average(p[: len(found[i][1]), k], weights=found[i][1])
    return np.clip(scores, 0.0, 1.0)


def _held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: the checksum of its id, modulo 3, is 1."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineModel | None:
    """Learn from ``most`` labelled documents that are not held out, chosen by a hash of their ids.

    None if there are no such documents.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~_held_out(F.col("doc_id"))).select("doc_id", "quality")
    # Ids are drawn first and texts fetched for these alone, so at most ``most`` rows are broadcast or collected.
    known = usable.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = known.orderBy(F.xxhash64("doc_id"), "quality").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(_features(F.col("text")).alias("f"), "quality").limit(2 * most)
    documents = [(np.array(r["f"]).reshape(-1, N_FEATURES), r["quality"]) for r in rows.toLocalIterator()]
    return fit(documents) if documents else None


def _features(text: Column) -> Column:
    """The features of a text's lines, one line after another."""

    @F.pandas_udf("array<double>")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([line_features(t)[0].ravel() for t in texts], dtype=object)

    return of_batch(text)


def quality_scores(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``, from its text alone.

    A null or blank text is scored as one blank line. Without a model, that is
    without labels to learn from, every score is 0.5. Columns other than
    ``doc_id`` and ``text`` are not read.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [score_texts(part, model) for part in in_batches(texts)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.select("doc_id", (score(F.col("text")) if model else F.lit(0.5)).alias("score"))


def line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its quality score, after learning from the labelled ones."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    scores = quality_scores(docs, learn_quality(docs, read_corpus_table(spark, tables_dir, "labels")))
    return scores.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
