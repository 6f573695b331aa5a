"""Load-side jobs: validate raw links, merge load batches, and deliver line appends.

Every job writes under a new folder of the checkpoint root and returns what
it stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.operators import edge_table as et
from trigon.operators import remote_append as ra
from trigon.session import new_work_dir
from trigon.sources.tables import read_append_requests, read_arcs, read_target_lines, read_targets

NULL_ENDPOINT, SELF_LOOP = "null_endpoint", "self_loop"


def clean_arcs(arcs: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine unusable links, drop repeated loads, and store the clean table.

    A row with a null endpoint (``null_endpoint``) or a self loop
    (``self_loop``) goes to ``out_dir/quarantine`` with all its columns and
    the reason. The other rows, with exact repeats removed, go to
    ``out_dir/clean``; rows that differ in any column, such as a link seen
    again later, are all kept.
    """
    reason = F.when(F.col("src").isNull() | F.col("dst").isNull(), F.lit(NULL_ENDPOINT)).when(
        F.col("src") == F.col("dst"), F.lit(SELF_LOOP)
    )
    spark = arcs.sparkSession
    arcs.where(reason.isNotNull()).withColumn("reason", reason).write.mode("errorifexists").parquet(
        f"{out_dir}/quarantine"
    )
    arcs.where(reason.isNull()).distinct().write.mode("errorifexists").parquet(f"{out_dir}/clean")
    return spark.read.schema(arcs.schema).parquet(f"{out_dir}/clean")


def arcs_clean_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw link table and store a clean, de-duplicated copy."""
    return clean_arcs(read_arcs(spark, tables_dir), new_work_dir(spark, "clean-arcs"))


ARCS_CLEAN_WRITE_SQL = """
SELECT DISTINCT * FROM arcs WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
"""


def edges_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every load batch of the link table into a stored edge table, then read it.

    The first half of the batches is merged first, then all of them: rows
    already stored are skipped, so the table ends the same as one merge of
    everything.
    """
    table = new_work_dir(spark, "edge-table")
    arcs = read_arcs(spark, tables_dir)
    middle = arcs.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    et.merge_batches(spark, arcs.where(F.col("batch_id") <= middle), table)
    et.merge_batches(spark, arcs, table)
    return et.read_edge_table(spark, table)


EDGES_MERGE_SQL = """
WITH r AS (SELECT DISTINCT * FROM arcs WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
SELECT least(src, dst) AS u, greatest(src, dst) AS v, min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at,
       count(*) AS n_obs, bool_or(src < dst) AS has_uv, bool_or(src > dst) AS has_vu
FROM r GROUP BY 1, 2
"""


def append_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target: requests received, retries, repeated deliveries and delivery lag."""
    return ra.append_delivery_report(read_append_requests(spark, tables_dir), read_targets(spark, tables_dir))


APPEND_DELIVERY_REPORT_SQL = """
WITH d AS (SELECT target_id, count(*) AS n FROM (SELECT DISTINCT * FROM append_requests) GROUP BY target_id)
SELECT r.target_id, EXISTS (SELECT 1 FROM targets t WHERE t.target_id = r.target_id) AS known,
  count(*) AS n_rows, count(DISTINCT request_id) AS n_requests,
  count(*) FILTER (WHERE attempt > 1) AS n_retries, count(*) - any_value(d.n) AS n_repeated_rows,
  CAST(max(floor((epoch_us(received_at) - epoch_us(sent_at)) / 1000000)) AS BIGINT) AS max_lag_seconds
FROM append_requests r JOIN d ON d.target_id = r.target_id GROUP BY r.target_id
"""


def remote_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each accepted request's line to what its target holds, once; store rejected requests."""
    root = new_work_dir(spark, "remote-append")
    ra.start_datasets(read_target_lines(spark, tables_dir), root)
    return ra.append_requests(spark, read_append_requests(spark, tables_dir), read_targets(spark, tables_dir), root)


REMOTE_APPEND_SQL = """
SELECT r.target_id, r.request_id, r.value FROM (
  SELECT request_id,
    first(target_id ORDER BY received_at, target_id, origin, value NULLS FIRST) AS target_id,
    first(value ORDER BY received_at, target_id, origin, value NULLS FIRST) AS value
  FROM append_requests GROUP BY request_id) r
JOIN targets t ON t.target_id = r.target_id AND t.active
"""
