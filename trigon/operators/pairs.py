"""All pairs of items inside each group, without one task per hot group.

Wedge generation is a self-join on the shared vertex: every two neighbours of
an apex form a pair. A plain equi-join on the apex would make one task
produce every pair of a hub, which is quadratic in the hub's degree and can
exceed any single executor. Here each group of ``n`` items is split into
``k = ceil(n / block_size)`` blocks by a hash of the item; the left copy of a
row is sent to every ``(its block, b)`` cell and the right copy to every
``(b, its block)`` cell, so the cell ``(i, j)`` sees exactly the items of
blocks ``i`` and ``j``. Every unordered pair meets in exactly one cell, and
no cell holds more than about ``block_size`` rows per side.

Groups with at most ``block_size`` items, nearly all of them in practice, take
a cheaper path: their items are collected into one sorted array, bounded by
the block size, and each item is paired with the items after it. That yields
exactly the pairs, with no candidates to filter and no second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.operators.keyed import join_per_key

DEFAULT_BLOCK_SIZE = 2048


def pairs_within_groups(
    items: DataFrame,
    group: str,
    item: str,
    left: str = "u",
    right: str = "v",
    block_size: int = DEFAULT_BLOCK_SIZE,
    carry: tuple[str, ...] = (),
    size_col: str | None = None,
) -> DataFrame:
    """Return ``(group, left, right, *carry_l, *carry_r)`` for each pair of items.

    ``items`` must hold each ``(group, item)`` once. Every unordered pair of
    distinct items of a group appears once, with ``left < right``. Columns in
    ``carry`` travel with their item and come out suffixed ``_l`` and ``_r``.
    With ``size_col``, each pair also carries its group's number of items.
    """
    sizes = items.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    # A hub's items reach their group size through a broadcast, not one task.
    tagged = join_per_key(items.select(group, item, *carry), sizes, group, "_n", sizes.agg(F.sum("_n")).scalar())
    small = _pairs_of_small_groups(tagged.where(F.col("_n") <= block_size), group, item, left, right, carry)
    large = _pairs_of_large_groups(tagged.where(F.col("_n") > block_size), group, item, left, right, block_size, carry)
    pairs = small.unionByName(large)
    return pairs.drop("_n") if size_col is None else pairs.withColumnRenamed("_n", size_col)


def _pairs_of_small_groups(
    tagged: DataFrame, group: str, item: str, left: str, right: str, carry: tuple[str, ...]
) -> DataFrame:
    # At most block_size items per group, so the collected array is bounded.
    members = tagged.groupBy(group).agg(
        F.array_sort(F.collect_list(F.struct(item, *carry))).alias("_m"), F.max("_n").alias("_n")
    )
    later = F.slice("_m", F.col("_i") + 2, F.greatest(F.size("_m") - F.col("_i") - 1, F.lit(0)))
    pairs = members.select(group, "_n", F.posexplode("_m").alias("_i", "_x"), "_m").select(
        group, "_n", "_x", F.explode(later).alias("_y")
    )
    return pairs.select(
        group,
        "_n",
        F.col(f"_x.{item}").alias(left),
        F.col(f"_y.{item}").alias(right),
        *[F.col(f"_x.{c}").alias(f"{c}_l") for c in carry],
        *[F.col(f"_y.{c}").alias(f"{c}_r") for c in carry],
    )


def _pairs_of_large_groups(
    tagged: DataFrame, group: str, item: str, left: str, right: str, block_size: int, carry: tuple[str, ...]
) -> DataFrame:
    blocks = (
        tagged.withColumn("_k", F.ceil(F.col("_n") / block_size).cast("int"))
        .withColumn("_b", F.pmod(F.xxhash64(item), F.col("_k")).cast("int"))
    )
    cells = F.explode(F.sequence(F.lit(0), F.col("_k") - 1))
    lhs = blocks.select(
        F.col(group),
        F.col("_n"),
        F.col(item).alias(left),
        *[F.col(c).alias(f"{c}_l") for c in carry],
        F.col("_b").alias("_bl"),
        cells.alias("_br"),
    )
    rhs = blocks.select(
        F.col(group),
        F.col(item).alias(right),
        *[F.col(c).alias(f"{c}_r") for c in carry],
        cells.alias("_bl"),
        F.col("_b").alias("_br"),
    )
    return (
        lhs.join(rhs, [group, "_bl", "_br"])
        .where(F.col(left) < F.col(right))
        .drop("_bl", "_br")
    )
