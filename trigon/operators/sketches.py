"""Approximate summaries: heavy hitters, distinct counts, quantiles, sampled triangles.

Each summary is built where the data lies and merged in a small final step,
so the raw rows are read once and never shuffled whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trigon.operators.graph import oriented_edges
from trigon.operators.triangles import triangle_count
from trigon.session import stored


def heaviest(df: DataFrame, key: str, k: int, tracked: int = 10_000) -> DataFrame:
    """``(key, estimate)``: the ``k`` most frequent values of ``key`` by a frequent-items sketch.

    The sketch tracks ``tracked`` values, and an estimate is off by at most
    ``3.5 / tracked`` of the rows. Nulls are not counted.
    """
    top = df.agg(F.expr(f"approx_top_k(`{key}`, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias(key), F.col("t.count").alias("estimate"))


def distinct_estimate(col: str, log_registers: int = 14) -> F.Column:
    """An HLL estimate of distinct values; 2^14 registers give about 0.8% standard error."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, log_registers))


def _drawn_wedges(groups: DataFrame, total: int, draws: int, seed: int) -> DataFrame:
    """About ``draws`` wedges ``(u, v)`` of groups ``(apex, k, nbrs)``, each of the ``total`` wedges equally likely."""
    share = F.col("k") * (F.col("k") - 1) / 2 * (draws / total)
    # The whole part of a group's share is certain; a hash decides about the rest.
    chance = F.pmod(F.xxhash64(F.lit(seed), "apex"), F.lit(1 << 30)) / float(1 << 30)
    n = (F.floor(share) + F.when(chance < share - F.floor(share), 1).otherwise(0)).cast("int")
    picked = groups.withColumn("n", n).where("n > 0").select("apex", "k", "nbrs", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i"))
    first = F.pmod(F.xxhash64(F.lit(seed), F.lit("first"), "apex", "i"), "k")
    other = F.pmod(F.xxhash64(F.lit(seed), F.lit("other"), "apex", "i"), F.col("k") - 1)
    picked = picked.withColumn("x", first).withColumn("y", other + F.when(other >= F.col("x"), 1).otherwise(0))
    ends = picked.select(F.get("nbrs", F.col("x").cast("int")).alias("a"), F.get("nbrs", F.col("y").cast("int")).alias("b"))
    return ends.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))


def sampled_triangle_estimate(edges: DataFrame, closed: int = 2500, draws: int = 200_000, seed: int = 7) -> DataFrame:
    """One row ``(n_triangles_estimate)`` from wedges drawn at random.

    In the degree-ordered graph every triangle has one wedge, and how many
    wedges there are follows from the sizes of the neighbour lists. So wedges
    are drawn from the lists without making the others, and the share that an
    edge closes gives the count. Draws go on until at least ``closed`` are: with
    2500 the standard error is 2%. Where that takes as many draws as there are
    wedges, the exact count is returned instead. A seed fixes the result,
    whatever the order of the rows.
    """
    graph = stored(edges.select("u", "v"), "sampled_edges")
    # Ordered by degree, a vertex points to at most sqrt(2m) others for m edges.
    lists = oriented_edges(graph).groupBy(F.col("src").alias("apex")).agg(F.count(F.lit(1)).alias("k"), F.array_sort(F.collect_list("dst")).alias("nbrs"))
    groups = stored(lists.where("k > 1"), "neighbour_lists")
    total = groups.agg(F.sum(F.expr("k * (k - 1) div 2"))).first()[0] or 0
    while draws < total:
        drawn = Observation()
        wedges = _drawn_wedges(groups, total, draws, seed).observe(drawn, F.count(F.lit(1)).alias("n"))
        found = wedges.join(graph, ["u", "v"], "left_semi").count()
        if found >= closed:
            return edges.sparkSession.createDataFrame([(total * found / drawn.get["n"],)], "n_triangles_estimate double")
        draws = int(draws * max(2.0, 1.2 * closed / max(found, 1)))
    return triangle_count(graph).select(F.col("n_triangles").cast("double").alias("n_triangles_estimate"))
