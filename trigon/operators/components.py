"""Connected components of an undirected link table, by contraction.

Each round points every vertex at its smallest neighbour, follows those
pointers to their ends, and replaces each link by one between the ends. Links
inside a group vanish, so the table shrinks until nothing is left. Only
per-vertex minima are aggregated (combined before the shuffle), no neighbour
list is ever collected, and every round is stored, so a hub with very many
links is spread by adaptive skew handling and a lost executor repeats one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.session import stored


def _followed(parents: DataFrame) -> DataFrame:
    """Replace each vertex's pointer by the end of its chain, doubling the reach each pass."""
    while True:
        step = parents.select(F.col("id").alias("parent"), F.col("parent").alias("_next"))
        moved = stored(
            parents.select("id", "parent").join(step, "parent", "left").select(
                "id",
                F.coalesce("_next", "parent").alias("parent"),
                F.col("_next").isNotNull().alias("_moved"),
            ),
            "pointers",
        )
        parents = moved.select("id", "parent")
        if moved.where("_moved").isEmpty():
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of ``links``; the component is its smallest vertex.

    ``links`` has columns ``u`` and ``v``. Direction, repeats and self links
    do not matter; links with a null end are ignored. Vertices without a link
    to another vertex are not returned, nor is anything for an empty table.
    """
    def plain(df: DataFrame) -> DataFrame:
        return df.where("u != v").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()

    left = stored(plain(links), "links")
    labels = None
    while not left.isEmpty():
        both = left.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("l"))
        smallest = both.groupBy(F.col("l.u").alias("id")).agg(F.min("l.v").alias("parent"))
        parents = _followed(stored(smallest.where("parent < id"), "pointers"))
        to_u = parents.select(F.col("id").alias("u"), F.col("parent").alias("_pu"))
        to_v = parents.select(F.col("id").alias("v"), F.col("parent").alias("_pv"))
        ends = left.join(to_u, "u", "left").join(to_v, "v", "left")
        left = stored(plain(ends.select(F.coalesce("_pu", "u").alias("u"), F.coalesce("_pv", "v").alias("v"))), "links")
        if labels is None:
            labels = parents
        else:
            moved = parents.select(F.col("id").alias("parent"), F.col("parent").alias("_to"))
            # Vertices that were an end until now start to point somewhere; the others follow their end.
            labels = stored(
                labels.join(moved, "parent", "left")
                .select("id", F.coalesce("_to", "parent").alias("parent"))
                .unionByName(parents),
                "labels",
            )
    if labels is None:
        return left.select(F.col("u").alias("id"), F.col("v").alias("component"))
    roots = labels.select(F.col("parent").alias("id")).distinct().withColumn("parent", F.col("id"))
    return labels.unionByName(roots).withColumnRenamed("parent", "component")
