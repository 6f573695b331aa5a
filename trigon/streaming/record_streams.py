"""Streaming jobs over arriving records: line append requests and landing edge-list files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trigon.operators import remote_append as ra
from trigon.session import stored
from trigon.sources import storage
from trigon.sources.edge_list import STRING_IDS, parse_edge_list, quarantine_lines
from trigon.sources.text_files import numbered_lines, qualified, with_places
from trigon.streaming.common import committed_batches, read_batches, run_until_caught_up, write_batch_once

DECISIONS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("target_id", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
INGESTED = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
    ]
)


def first_arrivals(requests: DataFrame) -> DataFrame:
    """One row per request that a micro-batch updates, with the earliest row of the batch it first came in.

    All rows of a batch have the same ``current_timestamp``, also when it is
    replayed, so ``is_new`` is true in just that first batch. What came before
    lies in Spark's state store, where a batch touches only its own requests.
    """
    arrived = requests.select("request_id", F.struct(F.current_timestamp().alias("batch_at"), "received_at", "target_id", "origin", "value").alias("row"))
    first = arrived.groupBy("request_id").agg(F.min("row").alias("row"), F.max("row.batch_at").alias("last_batch_at"))
    return first.select("request_id", "row.received_at", "row.target_id", "row.origin", "row.value", (F.col("row.batch_at") == F.col("last_batch_at")).alias("is_new"))


def run_append_stream(requests: DataFrame, targets: DataFrame, store_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append each streamed request's line to its target once, across batches and restarts.

    A batch decides every request it sees for the first time, taking the
    earliest-received row of it in the batch, and stores the decisions; a
    request decided by an earlier batch is ignored. Accepted lines are then
    appended per target. Both outputs are keyed by the batch id, so a
    replayed batch neither decides nor appends anything twice.

    The ids of all requests stay in the state store. Where they outgrow the
    memory of the executors, set ``spark.sql.streaming.stateStore.providerClass``
    to Spark's RocksDB provider before the first start.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        if batch_id in committed_batches(batch.sparkSession, f"{store_dir}/decisions"):
            # A replay: the decisions stand, but the state store still has to see every row.
            batch.write.format("noop").mode("overwrite").save()
        fresh = ra.decide(batch.where("is_new"), targets)
        decisions = batch.sparkSession.read.schema(DECISIONS).parquet(write_batch_once(fresh, f"{store_dir}/decisions", batch_id))
        accepted = decisions.where(F.col("reason").isNull())
        lines = accepted.select("target_id", F.coalesce("value", F.lit("")).alias("value"))
        write_batch_once(lines, f"{store_dir}/lines", batch_id, fmt="text", partition_by="target_id")

    return run_until_caught_up(first_arrivals(requests).writeStream.outputMode("update").foreachBatch(publish), checkpoint_dir)


def read_accepted(spark: SparkSession, store_dir: str) -> DataFrame:
    """``(target_id, request_id, value)`` of accepted requests whose lines are committed."""
    decided = committed_batches(spark, f"{store_dir}/decisions")
    appended = committed_batches(spark, f"{store_dir}/lines")
    paths = [decided[b] for b in sorted(decided) if b in appended]
    if not paths:
        return spark.createDataFrame([], "target_id bigint, request_id bigint, value string")
    decisions = spark.read.schema(DECISIONS).parquet(*paths)
    return decisions.where(F.col("reason").isNull()).select("target_id", "request_id", "value")


def rejected_requests(spark: SparkSession, store_dir: str) -> DataFrame:
    """``(request_id, target_id, reason)`` of every rejected request, once each."""
    decisions = read_batches(spark, f"{store_dir}/decisions", DECISIONS)
    return decisions.where(F.col("reason").isNotNull()).select("request_id", "target_id", "reason")


def target_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    """``(target_id, value)``: every line appended to every target."""
    return ra.target_lines(spark, store_dir)


def run_edge_file_ingest(spark: SparkSession, watch_dir: str, store_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Parse edge-list files as they land under ``watch_dir``; store arcs and quarantined lines.

    Large files are read in splits by many tasks, and their lines keep their
    numbers. Spark's file source records which files were processed, so each
    file is ingested once across restarts.
    """
    storage.make_folder(spark, watch_dir)
    root = qualified(spark, watch_dir)
    files = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n").text(watch_dir)
    keep = ("file_name", "line_no")

    def publish(batch: DataFrame, batch_id: int) -> None:
        lines = stored(numbered_lines(batch, root), "landed_lines")
        write_batch_once(parse_edge_list(lines, STRING_IDS, keep), f"{store_dir}/arcs", batch_id)
        write_batch_once(quarantine_lines(lines, STRING_IDS, keep), f"{store_dir}/quarantine", batch_id)

    return run_until_caught_up(with_places(files).writeStream.foreachBatch(publish), checkpoint_dir)


def read_ingested_arcs(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_batches(spark, f"{store_dir}/arcs", INGESTED)
