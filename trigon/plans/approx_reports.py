"""Approximate reports: cheaper answers with stated error bounds.

* ``approx_triangle_count``: the share of closed ones among wedges drawn at random.
* ``approx_distinct_out_neighbours``: an HLL sketch per source vertex.
* ``approx_degree_quantiles``: Greenwald-Khanna quantiles with rank error
  below 1e-4 of the vertex count.
* ``approx_top_out_degree``: a frequent-items sketch, count error below one
  thousandth of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trigon.operators import graph as g
from trigon.operators import sketches as sk
from trigon.sources.tables import read_arcs

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_triangle_count(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Triangle count estimated from wedges drawn at random; exact for small graphs."""
    return sk.sampled_triangle_estimate(g.undirected_edges(read_arcs(spark, tables_dir)), seed=seed)


def approx_distinct_out_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source vertex's distinct targets, estimated by an HLL sketch."""
    arcs = g.valid_arcs(read_arcs(spark, tables_dir))
    return arcs.groupBy(F.col("src").alias("id")).agg(
        sk.distinct_estimate("dst").cast("double").alias("n_distinct_estimate")
    )


def approx_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degrees at the 0.5, 0.9, 0.99 and 0.999 quantiles of the undirected degree distribution."""
    d = g.degree(g.undirected_edges(read_arcs(spark, tables_dir)))
    q = d.agg(F.percentile_approx("degree", list(QUANTILES), 10_000).alias("qs"))
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(x) for x in QUANTILES]).alias("q"), F.col("qs").alias("degree"))).alias(
            "r"
        )
    ).select(F.col("r.q").alias("q"), F.col("r.degree").cast("bigint").alias("degree"))


def approx_top_out_degree(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Up to ``k`` heaviest sources from a frequent-items sketch, ranked from 1."""
    arcs = g.valid_arcs(read_arcs(spark, tables_dir))
    top = sk.heaviest(arcs, "src", k).withColumnRenamed("src", "id")
    order = [F.col("estimate").desc(), F.col("id").asc()]
    # At most k rows: the window's single partition is bounded by k.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id",
        F.col("estimate").alias("out_degree_estimate"),
    )
