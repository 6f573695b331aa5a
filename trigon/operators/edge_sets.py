"""What many small sets of edges would each add to one stored graph.

All sets are judged in one pass, keyed by their name, and none sees the others.
New triangles are counted by the number of their new edges:

* One: the common neighbours of its ends in the stored graph. They don't depend
  on the set, so they are counted once for each edge, however many sets hold it.
  Links between two busy vertices are just those that many sets have.
* Two: the third corner is looked up among the neighbours in the set or the
  stored ones, whichever are fewer.
* Three: the triangles of the set alone.

So the work follows the new edges, not the stored graph times the sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.operators.graph import adjacency, degree, with_degrees
from trigon.operators.triangles import closed_wedges
from trigon.session import stored


def new_edges_per_set(edges: DataFrame, sets: DataFrame, name: str) -> DataFrame:
    """The rows ``(name, u, v)`` of ``sets`` whose edge is not among ``edges``."""
    return sets.join(edges, ["u", "v"], "left_anti").select(name, "u", "v")


def common_neighbours_of(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(u, v, n_common)`` for the distinct ``pairs`` with common neighbours in ``edges``; no pair is an edge."""
    fewer = F.col("du") <= F.col("dv")
    low, high = F.when(fewer, F.col("u")).otherwise(F.col("v")), F.when(fewer, F.col("v")).otherwise(F.col("u"))
    ends = with_degrees(pairs.select("u", "v").distinct(), degree(edges)).select(low.alias("low"), high.alias("high"))
    corners = ends.join(adjacency(edges).toDF("low", "w"), "low")
    closed = corners.join(edges, (F.least("high", "w") == F.col("u")) & (F.greatest("high", "w") == F.col("v")), "left_semi")
    return closed.groupBy(F.least("low", "high").alias("u"), F.greatest("low", "high").alias("v")).agg(F.count(F.lit(1)).alias("n_common"))


def _triangles_with_two_new(edges: DataFrame, new: DataFrame, name: str) -> DataFrame:
    """``(name)``, a row for each triangle of two new edges of a set and a stored one.

    The new edges meet at ``apex``. The stored one runs from ``u`` to ``v``.
    """
    ends = F.array(F.struct(F.col("u").alias("apex"), F.col("v").alias("u")), F.struct(F.col("v").alias("apex"), F.col("u").alias("u")))
    sides = new.select(name, F.explode(ends).alias("s")).select(name, "s.*")
    in_set = sides.groupBy(name, "apex").agg(F.count(F.lit(1)).alias("n_in_set")).where("n_in_set > 1")
    onward = edges.groupBy("u").agg(F.count(F.lit(1)).alias("n_stored"))
    first = sides.join(in_set, [name, "apex"]).join(onward, "u")
    second = sides.withColumnRenamed("u", "v")
    by_set = first.where("n_in_set <= n_stored").join(second, [name, "apex"]).where("u < v").join(edges, ["u", "v"], "left_semi")
    by_stored = first.where("n_in_set > n_stored").join(edges, "u").join(second, [name, "apex", "v"], "left_semi")
    return by_set.select(name).unionByName(by_stored.select(name))


def new_triangles_per_set(edges: DataFrame, new: DataFrame, name: str) -> DataFrame:
    """``(name, n_new_triangles)`` for the sets that complete a triangle.

    ``edges`` and ``new`` hold each edge once with ``u < v``; no edge of
    ``new`` is among ``edges``.
    """
    one = new.join(common_neighbours_of(edges, new), ["u", "v"]).select(name, F.col("n_common").alias("n"))
    two = _triangles_with_two_new(edges, new, name).select(name, F.lit(1).cast("bigint").alias("n"))
    # A vertex of a set is named by both, so the sets are separate parts of one graph.
    apart = new.select(*[F.struct(F.col(name).alias("set"), F.col(end).alias("id")).alias(end) for end in ("u", "v")])
    three = closed_wedges(apart).select(F.col("apex.set").alias(name), F.lit(1).cast("bigint").alias("n"))
    return one.unionByName(two).unionByName(three).groupBy(name).agg(F.sum("n").alias("n_new_triangles"))


def impact_per_set(edges: DataFrame, sets: DataFrame, names: DataFrame, name: str) -> DataFrame:
    """``(name, n_edges, n_new_edges, n_new_triangles)`` for every row of ``names``, zeros included.

    ``sets`` holds ``(name, u, v)``, each edge of a set once, and ``edges`` the
    stored graph.
    """
    known = stored(edges.select("u", "v"), "known_edges")
    # Short numbers stand for the names in all joins.
    numbered = stored(names.select(name).distinct().withColumn("_set", F.monotonically_increasing_id()), "set_numbers")
    members = stored(sets.join(numbered, name).select("_set", "u", "v"), "edge_sets")
    new = stored(new_edges_per_set(known, members, "_set"), "new_edges")
    counts = [
        members.groupBy("_set").agg(F.count(F.lit(1)).alias("n_edges")),
        new.groupBy("_set").agg(F.count(F.lit(1)).alias("n_new_edges")),
        new_triangles_per_set(known, new, "_set"),
    ]
    out = names.select(name).join(numbered, name, "left")
    for table in counts:
        out = out.join(table, "_set", "left")
    return out.select(name, *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_edges", "n_new_edges", "n_new_triangles")])
