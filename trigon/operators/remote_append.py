"""Append requested lines to target line datasets exactly once per request.

A request is one ``request_id``; retries and repeated deliveries of it are the
same request. It is accepted when its target exists and is active, and
rejected otherwise.

Layout under the append root:

* ``lines/run-*/target_id=N/``: lines appended by one run, per target. The
  line dataset of target ``N`` is every committed run's ``target_id=N``
  folder; nothing is ever rewritten.
  ``lines/before/`` holds what the targets had at the start, if they had any.
* ``ledger/run-*/``: the requests a run is about to append, written and
  committed before the run's lines.
* ``rejected/run-*/``: rejected requests with a reason, each stored once.
* ``decisions/run-*/``: every request of a run with its decision, the input
  of that run's other writes.

A request counts as appended only when both its ledger folder and its run's
lines folder are committed. If a run stops between the two writes its lines
folder is uncommitted and never read, and the next run appends the request
again in a new folder, so every accepted request ends up appended once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trigon.sources import storage

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("target_id", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)
REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("target_id", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)
DECISIONS_SCHEMA = T.StructType([*LEDGER_SCHEMA.fields, T.StructField("reason", T.StringType())])
UNKNOWN_TARGET, INACTIVE_TARGET = "unknown_target", "inactive_target"


def one_row_per_request(requests: DataFrame) -> DataFrame:
    """``(request_id, target_id, value)`` from the earliest-received row of each request.

    Of rows received at the same instant the one with the smallest target
    counts, then origin, then value, nulls first, so the choice never depends
    on how rows are partitioned.
    """
    order = F.struct("received_at", "target_id", "origin", "value")
    first = F.min_by(F.struct("target_id", "value"), order)
    return requests.groupBy("request_id").agg(first.alias("r")).select("request_id", "r.target_id", "r.value")


def decide(requests: DataFrame, targets: DataFrame) -> DataFrame:
    """Each request with ``reason``: null when accepted, else why it is rejected."""
    t = targets.select("target_id", F.col("active").alias("_active"))
    return (
        one_row_per_request(requests)
        .join(t, "target_id", "left")
        .select(
            "request_id",
            "target_id",
            "value",
            F.when(F.col("_active").isNull(), F.lit(UNKNOWN_TARGET))
            .when(~F.col("_active"), F.lit(INACTIVE_TARGET))
            .alias("reason"),
        )
    )


def _read_runs(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """The rows of all given runs, in one scan."""
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def appended_requests(spark: SparkSession, root: str) -> DataFrame:
    """``(request_id, target_id, value)`` of requests whose lines are committed."""
    runs = [
        f"{root}/ledger/{name}"
        for name in storage.list_subfolders(spark, f"{root}/ledger")
        if storage.is_committed(spark, f"{root}/ledger/{name}") and storage.is_committed(spark, f"{root}/lines/{name}")
    ]
    return _read_runs(spark, runs, LEDGER_SCHEMA)


def stored_rejections(spark: SparkSession, root: str) -> DataFrame:
    return _read_runs(spark, storage.committed_subfolders(spark, f"{root}/rejected"), REJECTED_SCHEMA)


def start_datasets(lines: DataFrame, root: str) -> None:
    """Store what the targets hold before any append: the rows ``(target_id, value)`` of ``lines``, a line each."""
    _write_lines(lines, f"{root}/lines/before")


def _write_lines(lines: DataFrame, path: str) -> None:
    rows = lines.select("target_id", F.coalesce("value", F.lit("")).alias("value"))
    rows.write.mode("errorifexists").partitionBy("target_id").option("lineSep", "\n").text(path)


def target_lines(spark: SparkSession, root: str) -> DataFrame:
    """``(target_id, value)``: every line of every target dataset under ``root``."""
    frames = [
        spark.read.option("lineSep", "\n").text(path).select(F.col("target_id").cast("bigint"), "value")
        for path in storage.committed_subfolders(spark, f"{root}/lines")
        if storage.list_subfolders(spark, path)  # a run with nothing to append has no target folders
    ]
    if not frames:
        return spark.createDataFrame([], "target_id bigint, value string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def append_requests(spark: SparkSession, requests: DataFrame, targets: DataFrame, root: str) -> DataFrame:
    """Append every accepted, not yet appended request; return all accepted requests.

    Safe to run again on the same or growing input after a stop at any
    point: requests already appended are skipped and rejections already
    stored are not stored again.
    """
    run = f"run-{uuid.uuid4().hex[:12]}"
    # One row per request, stored once so both outputs read it instead of
    # aggregating the raw requests twice.
    decide(requests, targets).write.mode("errorifexists").parquet(f"{root}/decisions/{run}")
    decided = spark.read.schema(DECISIONS_SCHEMA).parquet(f"{root}/decisions/{run}")

    rejected = decided.where(F.col("reason").isNotNull()).select("request_id", "target_id", "reason")
    rejected.join(stored_rejections(spark, root), "request_id", "left_anti").write.mode("errorifexists").parquet(
        f"{root}/rejected/{run}"
    )

    accepted = decided.where(F.col("reason").isNull()).select("request_id", "target_id", "value")
    pending = accepted.join(appended_requests(spark, root), "request_id", "left_anti")
    pending.write.mode("errorifexists").parquet(f"{root}/ledger/{run}")
    intent = spark.read.schema(LEDGER_SCHEMA).parquet(f"{root}/ledger/{run}")
    _write_lines(intent, f"{root}/lines/{run}")
    return accepted.select("target_id", "request_id", "value")


def append_delivery_report(requests: DataFrame, targets: DataFrame) -> DataFrame:
    """Per target named in the requests: rows, requests, retries, repeated rows and worst lag.

    Rows are first grouped by all their columns (spreading a busy target over
    many tasks by the rest of the row); every figure then comes from those
    groups and their copy counts.
    """
    lag = F.floor((F.unix_micros("received_at") - F.unix_micros("sent_at")) / 1_000_000).cast("bigint")
    rows = requests.groupBy(*requests.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_target = rows.groupBy("target_id").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.coalesce(F.sum(F.when(F.col("attempt") > 1, F.col("_copies"))), F.lit(0)).alias("n_retries"),
        F.max(lag).alias("max_lag_seconds"),
    )
    n_requests = (
        rows.select("target_id", "request_id").distinct().groupBy("target_id").agg(F.count(F.lit(1)).alias("n_requests"))
    )
    known = targets.select("target_id", F.lit(True).alias("_known"))
    return (
        per_target.join(n_requests, "target_id")
        .join(known, "target_id", "left")
        .select(
            "target_id",
            F.coalesce("_known", F.lit(False)).alias("known"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
            "n_requests",
            F.col("n_retries").cast("bigint").alias("n_retries"),
            (F.col("n_rows") - F.col("_distinct")).cast("bigint").alias("n_repeated_rows"),
            "max_lag_seconds",
        )
    )
