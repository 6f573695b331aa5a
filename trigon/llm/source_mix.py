"""Mixing sources to target weights by repeating or thinning their documents.

The words of each source are added up, each source gets a target number of
words from its weight, and target over size is its repetition rate. A
document is then emitted ``floor(rate)`` times, plus once more if a number
drawn from a hash of the document falls below the rate's fraction. Nothing
depends on partitioning, so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.llm.corpus import n_words, read_corpus_table
from trigon.operators.lines import freeze_sorted, number_frozen
from trigon.session import stored

#: Weights given to the sources in order of their names, again and again.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source is repeated more often than this.
MAX_RATE = 3.0
#: A table of sources up to this many rows is broadcast; a larger one is joined by shuffle.
BROADCAST_ROWS = 50_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_rate: float = MAX_RATE) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size)`` rows.

    Sources are ordered by code point, null last, and take ``weights`` in
    turn. The targets share the total size by weight. A target above
    ``max_rate`` times its source's size stops there, and the excess is shared
    by weight among the others until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = number_frozen(freeze_sorted(totals, [F.col("source").asc_nulls_last()]))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights)).cast("int") + 1)
    ordered = numbered.withColumn("position", F.col("position") - 1)
    table = stored(ordered.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * max_rate).alias("most")), "sources")

    # One row of sums per pass; ``level`` is the number of words for a weight of one.
    capped, level = -1, 0.0
    while True:
        full = F.col("weight") * level > F.col("most") if level else F.lit(False)
        sums = table.agg(
            F.count_if(full).alias("n"),
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, F.col("most")).otherwise(0.0)).alias("spent"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if sums["n"] == capped or not sums["open"]:
            break
        capped, level = sums["n"], (sums["total"] - sums["spent"]) / sums["open"]
    return table.select("source", "source_size", F.least(F.col("weight") * level, "most").alias("target"))


def _draw(seed: int) -> Column:
    """A number in [0, 1) that depends on the document and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), 11) / F.lit(float(2**53))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_rate: float = MAX_RATE, seed: int = 17) -> DataFrame:
    """``(row, size, source_size, target, copies)``: how often each document enters the mix.

    ``row`` holds the document's own columns, whatever they are called.
    ``size`` counts words, 0 for a null text. A null source is a source of
    its own. A source without words has rate 0, and repeated rows are drawn
    alike. An empty table gives an empty result.
    """
    sized = docs.select(F.struct("*").alias("row"), n_words(F.col("text")).alias("size"))
    targets = source_targets(docs.select("source", n_words(F.col("text")).alias("size")), weights, max_rate)
    if targets.count() <= BROADCAST_ROWS:
        targets = F.broadcast(targets)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    extra = (_draw(seed) < rate - F.floor(rate)).cast("long")
    return sized.join(targets, F.col("row.source").eqNullSafe(targets["source"])).select(
        "row", "size", "source_size", "target", (F.floor(rate) + extra).alias("copies")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, each document as often as it is taken."""
    mix = mix_sources(docs, **options).where("copies > 0")
    return mix.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def source_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes of it."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
