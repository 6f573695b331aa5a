"""Streaming jobs over link rows: out-degrees, the edge table and a running triangle count.

Each job reads a streaming DataFrame of arcs, keeps its progress in a
checkpoint folder and its results in a store folder, and can be stopped and
started again at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trigon.operators.edge_table import merge_batches
from trigon.operators.graph import degree, valid_arcs, with_degrees
from trigon.streaming.common import read_batches, run_until_caught_up, write_batch_once

OUT_DEGREE_UPDATES = T.StructType([T.StructField("id", T.LongType()), T.StructField("out_degree", T.LongType())])

EDGES = T.StructType([T.StructField("u", T.LongType()), T.StructField("v", T.LongType())])
COUNTS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("n_triangles", T.LongType()),
        T.StructField("n_edges", T.LongType()),
    ]
)


# -- out-degrees ----------------------------------------------------------------


def run_out_degree_stream(arcs: DataFrame, store_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep per-vertex out-degrees current; each batch stores the counts it changed.

    The running counts live in Spark's checkpointed state store; each
    micro-batch writes only the vertices whose count changed.
    """
    counts = valid_arcs(arcs).groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, f"{store_dir}/updates", batch_id)

    return run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint_dir)


def read_out_degrees(spark: SparkSession, store_dir: str) -> DataFrame:
    """``(id, out_degree)`` as of the last committed batch; counts only grow, so the latest is the largest."""
    updates = read_batches(spark, f"{store_dir}/updates", OUT_DEGREE_UPDATES)
    return updates.groupBy("id").agg(F.max("out_degree").alias("out_degree"))


# -- edge table -------------------------------------------------------------------


def run_edge_merge_stream(arcs: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Merge streamed arcs into a stored edge table, which :func:`trigon.operators.edge_table.read_edge_table` reads.

    Rows may come in any order and however late. A row counts once, also if
    it comes again in another micro-batch or a micro-batch is replayed.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        merge_batches(batch.sparkSession, batch, table_dir)

    return run_until_caught_up(arcs.writeStream.foreachBatch(publish), checkpoint_dir)


# -- running triangle count ----------------------------------------------------------


def triangles_with_new_edges(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row ``(n)``: triangles of ``old + new`` that use at least one edge of ``new``.

    ``old`` and ``new`` are disjoint ``(u, v)`` edge sets. For each new edge
    the third corners are looked up from its lower-degree end only, and a
    triangle is counted by its smallest new edge, so it is counted once.
    """
    both = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    ends = with_degrees(new, degree(both)).select(
        "u",
        "v",
        F.when(F.col("du") <= F.col("dv"), F.col("u")).otherwise(F.col("v")).alias("low"),
        F.when(F.col("du") <= F.col("dv"), F.col("v")).otherwise(F.col("u")).alias("high"),
    )
    adj = both.select(
        F.explode(
            F.array(
                F.struct(F.col("u").alias("id"), F.col("v").alias("w"), F.col("is_new").alias("new_lw")),
                F.struct(F.col("v").alias("id"), F.col("u").alias("w"), F.col("is_new").alias("new_lw")),
            )
        ).alias("a")
    ).select("a.*")
    corners = ends.join(adj, ends.low == adj.id).where(F.col("w") != F.col("high")).drop("id")
    closing = both.select(F.col("u").alias("cu"), F.col("v").alias("cv"), F.col("is_new").alias("new_hw"))
    tri = corners.join(
        closing,
        (closing.cu == F.least("high", "w")) & (closing.cv == F.greatest("high", "w")),
    )
    this = F.struct("u", "v")
    side_lw = F.struct(F.least("low", "w"), F.greatest("low", "w"))
    side_hw = F.struct(F.least("high", "w"), F.greatest("high", "w"))
    first_new = (~F.col("new_lw") | (this < side_lw)) & (~F.col("new_hw") | (this < side_hw))
    return tri.where(first_new).agg(F.count(F.lit(1)).alias("n"))


def run_triangle_count_stream(arcs: DataFrame, store_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Publish the exact triangle count of all edges seen so far after every batch.

    Spark's de-duplication state passes each edge on only the first time it
    is seen. A batch stores its new edges, counts the triangles they close
    against the edges of earlier batches, and appends the running totals.
    A replayed batch reuses whatever it had already committed.
    """
    valid = arcs.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    first_seen = valid.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).dropDuplicates(
        ["u", "v"]
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts_dir, edges_dir = f"{store_dir}/counts", f"{store_dir}/edges"
        published = read_batches(spark, counts_dir, COUNTS)
        if published.where(F.col("batch_id") == batch_id).limit(1).count():
            return
        new_dir = write_batch_once(batch, edges_dir, batch_id)
        new = spark.read.schema(EDGES).parquet(new_dir)
        old = read_batches(spark, edges_dir, EDGES, below=batch_id)
        last = published.orderBy(F.col("batch_id").desc()).limit(1).collect()
        prev_t, prev_e = (last[0]["n_triangles"], last[0]["n_edges"]) if last else (0, 0)
        delta = triangles_with_new_edges(old, new).first()["n"]
        n_new = new.count()
        row = spark.createDataFrame([(batch_id, prev_t + delta, prev_e + n_new)], COUNTS)
        write_batch_once(row, counts_dir, batch_id)

    return run_until_caught_up(first_seen.writeStream.outputMode("append").foreachBatch(publish), checkpoint_dir)


def read_triangle_count(spark: SparkSession, store_dir: str) -> DataFrame:
    """One row ``(n_triangles, n_edges)``: the last published count (zeros before any batch)."""
    counts = read_batches(spark, f"{store_dir}/counts", COUNTS)
    zero = spark.createDataFrame([(-1, 0, 0)], COUNTS)
    latest = counts.unionByName(zero).orderBy(F.col("batch_id").desc()).limit(1)
    return latest.select("n_triangles", "n_edges")
