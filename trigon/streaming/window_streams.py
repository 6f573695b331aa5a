"""Hourly link counts from a stream, with a lateness rule on the load clock.

A row observed at ``seen_at`` belongs to the UTC hour window holding it. It
counts if it was loaded at most ``allowed_lateness`` after the window ends;
later rows are stored aside as late, and rows without ``seen_at`` are
dropped. A window is final, and emitted, when the stream's load clock (the
largest ``loaded_at`` of any row) passes the window's end plus the allowed
lateness. With rows in load order that happens once. If a row that counts
arrives after its window was emitted, because rows came out of load order,
the window is emitted again with corrected counts, and readers take the
newest.

Lateness here is measured on ``loaded_at`` while windows follow ``seen_at``,
which a single Spark watermark cannot express, so the job keeps its own
per-batch partial counts and emits from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trigon.functions.time import MICROS_PER_HOUR, utc_hour_start
from trigon.streaming.common import read_batches, run_until_caught_up, write_batch_once

PARTIALS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("max_loaded_at", T.TimestampType()),
    ]
)
WINDOWS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_pairs", T.LongType()),
        T.StructField("version", T.LongType()),
    ]
)


def run_hourly_counts(arcs: DataFrame, store_dir: str, checkpoint_dir: str, allowed_lateness_hours: int = 48) -> StreamingQuery:
    """Count streamed rows per UTC hour of observation, emitting each window once final."""
    lateness = allowed_lateness_hours * MICROS_PER_HOUR
    final_after = F.unix_micros("window_start") + MICROS_PER_HOUR + lateness

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        timed = batch.where(F.col("seen_at").isNotNull()).withColumn("window_start", utc_hour_start("seen_at"))
        late = timed.where(F.unix_micros("loaded_at") > final_after)
        write_batch_once(late.drop("window_start"), f"{store_dir}/late", batch_id)
        counted = timed.where(F.unix_micros("loaded_at") <= final_after)
        counts = counted.groupBy("window_start", "src", "dst").agg(F.count(F.lit(1)).alias("n"))
        # Each batch stores the load clock of all its rows beside its counts, in a row without a window.
        clock = batch.agg(F.max("loaded_at").alias("max_loaded_at"))
        rows = counts.unionByName(clock, allowMissingColumns=True).select(*PARTIALS.fieldNames())
        own = spark.read.schema(PARTIALS).parquet(write_batch_once(rows, f"{store_dir}/partials", batch_id))
        write_batch_once(_final_windows(spark, own, batch_id), f"{store_dir}/emitted", batch_id)

    def _final_windows(spark: SparkSession, own: DataFrame, batch_id: int) -> DataFrame:
        """Windows that became final with this batch, and final ones that it adds rows to."""
        earlier = read_batches(spark, f"{store_dir}/partials", PARTIALS, below=batch_id)
        before = earlier.where("window_start IS NULL").agg(F.unix_micros(F.max("max_loaded_at"))).first()[0]
        reached, lowest = own.agg(F.unix_micros(F.max("max_loaded_at")), F.unix_micros(F.min("window_start"))).first()
        before = -(2**62) if before is None else before
        now = before if reached is None else max(before, reached)
        # Windows before both bounds are as they were; Parquet statistics skip files that hold no others.
        start = min(before - lateness - MICROS_PER_HOUR, now if lowest is None else lowest)
        touched = own.where("window_start IS NOT NULL").select("window_start", F.lit(True).alias("touched")).distinct()
        open_counts = earlier.unionByName(own).where(
            (F.col("window_start") >= F.timestamp_micros(F.lit(start))) & (final_after < now)
        )
        changed = open_counts.join(touched, "window_start", "left").where(F.col("touched") | (final_after >= before))
        both = F.col("src").isNotNull() & F.col("dst").isNotNull()
        return changed.groupBy("window_start").agg(
            F.timestamp_micros(F.unix_micros("window_start") + MICROS_PER_HOUR).alias("window_end"),
            F.sum("n").alias("n_rows"),
            F.count_distinct(F.when(both, F.struct("src", "dst"))).alias("n_pairs"),
            F.lit(batch_id).cast("bigint").alias("version"),
        )

    return run_until_caught_up(arcs.writeStream.foreachBatch(publish), checkpoint_dir)


def read_hourly_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every emitted window ``(window_start, window_end, n_rows, n_pairs)``, as last corrected."""
    emitted = read_batches(spark, f"{store_dir}/emitted", WINDOWS)
    newest = emitted.groupBy("window_start").agg(F.max_by(F.struct("window_end", "n_rows", "n_pairs"), "version").alias("w"))
    return newest.select("window_start", "w.*")
