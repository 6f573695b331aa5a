"""Joining one-row-per-key values onto rows when a few keys own most rows.

A shuffle join sends every row of a key to one task, so a key that owns a
third of the rows makes one task do a third of the work. Spark's adaptive
skew handling cannot help when the per-key side is an aggregate feeding the
join directly, which is the usual case (degrees, group sizes). Here the keys
whose weight (their number of rows) exceeds both ``total / HOT_SHARE`` and what
one task bears with ease are served from a broadcast: the weights sum to
``total``, so there are at most ``HOT_SHARE`` such keys, a bound that holds at
any data size. The other keys go through an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 100_000
# Rows of one key that a task joins with ease.
TASK_ROWS = 100_000
# Hot rows are spread over this many shuffle keys on their way through the join.
SPREAD = 1024


def join_per_key(rows: DataFrame, table: DataFrame, key: str, weight: str, total: Column, task_rows: int = TASK_ROWS) -> DataFrame:
    """Inner-join ``table`` (one row per ``key``) onto ``rows``, hot keys by broadcast.

    ``weight`` is the table column counting each key's rows and ``total`` its
    sum, usually a scalar subquery, so the split is decided when the query
    runs and nothing is computed eagerly. It is one plan, not a union: hot
    rows take their values from the broadcast and enter the shuffle join with
    a null key and a spreading salt, so they match nothing there and land on
    many tasks, while every other row joins by its key.
    """
    values = [c for c in table.columns if c != key]
    hot = table.where((F.col(weight) > task_rows) & (F.col(weight) * HOT_SHARE > total)).select(
        key, *[F.col(c).alias(f"_hot_{c}") for c in values]
    )
    tagged = rows.join(F.broadcast(hot), key, "left")
    is_hot = F.col(f"_hot_{weight}").isNotNull()
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(SPREAD))
    # Not a constant: Spark would drop it from the shuffle, and all hot rows would meet in one task.
    by_key = F.pmod(F.xxhash64(key), F.lit(SPREAD))
    probe = tagged.withColumn("_k", F.when(~is_hot, F.col(key))).withColumn(
        "_s", F.when(is_hot, salt).otherwise(by_key).cast("bigint")
    )
    cold = table.select(F.col(key).alias("_k"), by_key.cast("bigint").alias("_s"), *[
        F.col(c).alias(f"_cold_{c}") for c in values
    ])
    joined = probe.join(cold, ["_k", "_s"], "left")
    out = joined.select(
        *rows.columns, *[F.coalesce(f"_hot_{c}", f"_cold_{c}").alias(c) for c in values]
    )
    return out.where(F.col(weight).isNotNull())
