"""Where jobs keep their stored outputs, and how they learn it from the session.

Stored stages, quarantines and append ledgers must live on storage every
executor can reach. The cluster names that place in ``spark.checkpoint.dir``;
jobs create a fresh sub-folder there for each run so two runs never share
files. Only a local-mode session without the setting gets a private temporary
folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a local-mode session, a new temporary folder
    is created and registered as the checkpoint folder. On a cluster the
    setting is required, because a machine-local folder is not visible to
    other executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    sc = spark.sparkContext
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="trigon-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder under the checkpoint root and read it back.

    This cuts the lineage: later steps, and retries after a lost executor,
    start from the written files.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, by: str) -> DataFrame:
    """``df`` shuffled by a column, in the way of rows that :func:`stored_by` keeps."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), by)


def stored_by(df: DataFrame, name: str, by: str) -> DataFrame:
    """Like :func:`stored`, with the rows dealt by a column.

    They stay where they are when they are joined or grouped by it, so only the
    other side of a join is shuffled.
    """
    spark = df.sparkSession
    rows = dealt(df, by)
    # Only tables can be bucketed. The name is dropped once the table is read; its files stay.
    table = f"stored_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.format("parquet").bucketBy(buckets, by).sortBy(by).option("path", new_work_dir(spark, name)).saveAsTable(table)
    kept = spark.table(table).select(*df.columns)
    spark.sql(f"DROP TABLE {table}")
    return kept
