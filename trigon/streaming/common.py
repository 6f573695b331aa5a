"""Shared pieces of the streaming jobs: idempotent batch outputs and running a query.

Structured Streaming replays a micro-batch after a failure with the same
offsets and the same restored state, so ``foreachBatch`` sees the same rows
again. Outputs are therefore keyed by the batch id: each batch writes into a
new folder ``b<batch id>-<attempt>``, a batch whose output is already
committed is skipped, and readers take exactly one committed folder per
batch. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trigon.sources import storage


def _batch_of(name: str) -> int | None:
    if not name.startswith("b") or "-" not in name:
        return None
    head = name[1:].split("-", 1)[0]
    return int(head) if head.isdigit() else None


def committed_batches(spark: SparkSession, folder: str) -> dict[int, str]:
    """``{batch id: committed output folder}``, the first committed attempt of each batch."""
    found: dict[int, str] = {}
    for path in storage.committed_subfolders(spark, folder):
        batch = _batch_of(path.rsplit("/", 1)[-1])
        if batch is not None and batch not in found:
            found[batch] = path
    return found


def write_batch_once(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet", partition_by: str | None = None) -> str:
    """Write ``df`` as the output of ``batch_id`` unless one is already committed; return its folder."""
    spark = df.sparkSession
    done = committed_batches(spark, folder).get(batch_id)
    if done is not None:
        return done
    target = f"{folder}/b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.format(fmt).option("lineSep", "\n").save(target)
    return target


def read_batches(spark: SparkSession, folder: str, schema: T.StructType, below: int | None = None) -> DataFrame:
    """Rows of every committed batch output under ``folder`` (batches before ``below`` only, if given)."""
    paths = [p for b, p in sorted(committed_batches(spark, folder).items()) if below is None or b < below]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def run_until_caught_up(writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
    """Process everything available now, keeping progress in ``checkpoint_dir``, and stop.

    A later call with the same checkpoint folder resumes after the last
    committed batch, so stopping and starting again never repeats or skips
    input.
    """
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def for_each_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch handler so it runs on the batch's own session."""

    def handler(df: DataFrame, batch_id: int) -> None:
        fn(df, int(batch_id))

    return handler
