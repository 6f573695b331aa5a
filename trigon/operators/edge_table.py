"""An undirected edge table kept current by merging load batches.

The table folder holds every distinct observation of a link, sorted by load
batch within each file. A merge adds the observations that are not stored yet, so a batch
that is applied again, in parts, or after an interrupted merge ends up stored
once. It compares new rows only with the range of batches they belong to, and
Parquet statistics skip the rest. Reading the table folds the observations to
one row per edge.

One merge at a time may write to a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trigon.sources import storage
from trigon.sources.tables import ARCS_SCHEMA


def read_observations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every distinct link row merged so far, with the columns of the link table."""
    if not storage.exists(spark, table_dir):
        return spark.createDataFrame([], ARCS_SCHEMA)
    return spark.read.schema(ARCS_SCHEMA).parquet(table_dir).select(*ARCS_SCHEMA.fieldNames())


def merge_batches(spark: SparkSession, arcs: DataFrame, table_dir: str) -> int:
    """Add the rows of ``arcs`` that the table lacks; return how many.

    Rows with a null endpoint and self loops are ignored. Rows equal in every
    column are one observation.
    """
    valid = arcs.select(*ARCS_SCHEMA.fieldNames()).where("src IS NOT NULL AND dst IS NOT NULL AND src <> dst")
    low, high = valid.agg(F.min("batch_id"), F.max("batch_id")).first()
    # The range is known before the scan, so row groups of other batches are skipped.
    touched = F.col("batch_id").between(low, high) | F.col("batch_id").isNull()
    added = Observation()
    new = valid.subtract(read_observations(spark, table_dir).where(touched)).observe(added, F.count(F.lit(1)).alias("n"))
    new.hint("rebalance").sortWithinPartitions("batch_id").write.mode("append").parquet(table_dir)
    return added.get["n"]


def read_edge_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(u, v, first_seen_at, last_seen_at, n_obs, has_uv, has_vu)``: the table as of now."""
    return read_observations(spark, table_dir).groupBy(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).agg(
        F.min("seen_at").alias("first_seen_at"),
        F.max("seen_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("n_obs"),
        F.bool_or(F.col("src") < F.col("dst")).alias("has_uv"),
        F.bool_or(F.col("src") > F.col("dst")).alias("has_vu"),
    )
