"""Wedges, virtual edges and exact triangles.

A *wedge* is a path ``u - apex - v`` over two edges. Its *virtual edge* is the
pair ``(u, v)``; when that pair is itself an edge the wedge closes into a
triangle. Which wedges are generated depends on ``order``:

* ``"degree"``: the apex ranks below both ends by ``(degree, id)``. Every
  triangle has exactly one such wedge, and the total is ``O(m ** 1.5)``.
* ``"id"``: the apex has a smaller id than both ends. Also one wedge per
  triangle, but hubs with small ids make it much larger.
* ``"none"``: every wedge; ``n_wedges`` per pair is then the number of common
  neighbours, and a triangle is seen from each of its three corners.

Triangle operators always use degree order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.operators.graph import adjacency, degree, oriented_edges
from trigon.operators.pairs import pairs_within_groups

DEGREE = "degree"
ID = "id"
NONE = "none"


def wedge_sources(edges: DataFrame, order: str = DEGREE, degrees: DataFrame | None = None) -> DataFrame:
    """``(apex, nbr)``: the neighbours each apex pairs up under ``order``."""
    if order == DEGREE:
        o = oriented_edges(edges, degrees)
        return o.select(F.col("src").alias("apex"), F.col("dst").alias("nbr"))
    if order == ID:
        return edges.select(F.col("u").alias("apex"), F.col("v").alias("nbr"))
    if order == NONE:
        return adjacency(edges).select(F.col("id").alias("apex"), "nbr")
    raise ValueError(f"order must be '{DEGREE}', '{ID}' or '{NONE}', not {order!r}")


def wedges(edges: DataFrame, order: str = DEGREE, degrees: DataFrame | None = None) -> DataFrame:
    """``(apex, u, v)`` with ``u < v``: one row per wedge under ``order``."""
    return pairs_within_groups(wedge_sources(edges, order, degrees), "apex", "nbr")


def _edge_marker(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v", F.lit(True).alias("is_edge"))


def virtual_edges(edges: DataFrame, order: str = DEGREE) -> DataFrame:
    """``(u, v, n_wedges, is_edge)``: wedges counted per endpoint pair.

    Pairs are never deduplicated by triangle: two triangles can share a
    closing edge, and each contributes its own wedge.
    """
    counts = wedges(edges, order).groupBy("u", "v").agg(F.count(F.lit(1)).alias("n_wedges"))
    return counts.join(_edge_marker(edges), ["u", "v"], "left").select(
        "u", "v", "n_wedges", F.coalesce("is_edge", F.lit(False)).alias("is_edge")
    )


def closed_wedges(edges: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """``(apex, u, v)``: one row per triangle, as its lowest-ranked corner and the other two."""
    return wedges(edges, DEGREE, degrees).join(edges, ["u", "v"], "left_semi")


def closed_wedges_with(edges: DataFrame, attrs: tuple[str, ...]) -> DataFrame:
    """Each triangle once, with an attribute of each of its three edges.

    Returns ``(apex, u, v, {a}_l, {a}_r, {a}_c)`` for every ``a`` in
    ``attrs``: ``_l`` belongs to edge apex-u, ``_r`` to apex-v and ``_c`` to
    the closing edge u-v. The attributes ride along the orientation and the
    wedge join, so no triangle has to be joined back to its edges.
    """
    items = oriented_edges(edges, None, attrs).withColumnRenamed("src", "apex").withColumnRenamed("dst", "nbr")
    w = pairs_within_groups(items, "apex", "nbr", carry=attrs)
    closing = edges.select("u", "v", *[F.col(a).alias(f"{a}_c") for a in attrs])
    return w.join(closing, ["u", "v"])


def triangle_count(edges: DataFrame) -> DataFrame:
    """One row ``(n_triangles)``; 0 for an empty or triangle-free graph."""
    return closed_wedges(edges).agg(F.count(F.lit(1)).alias("n_triangles"))


def triangles(edges: DataFrame) -> DataFrame:
    """``(a, b, c)`` with ``a < b < c``: every triangle once."""
    s = F.array_sort(F.array("apex", "u", "v"))
    return closed_wedges(edges).select(s[0].alias("a"), s[1].alias("b"), s[2].alias("c"))


def vertex_triangles(edges: DataFrame) -> DataFrame:
    """``(id, degree, n_triangles)`` for every vertex on an edge, zeros included."""
    d = degree(edges)
    per_vertex = (
        closed_wedges(edges, d)
        .select(F.explode(F.array("apex", "u", "v")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_triangles"))
    )
    return d.join(per_vertex, "id", "left").select(
        "id", "degree", F.coalesce("n_triangles", F.lit(0)).cast("bigint").alias("n_triangles")
    )


def edge_support(edges: DataFrame) -> DataFrame:
    """``(u, v, support)``: triangles containing each edge, zeros included."""
    sides = F.array(
        F.struct(F.least("apex", "u").alias("u"), F.greatest("apex", "u").alias("v")),
        F.struct(F.least("apex", "v").alias("u"), F.greatest("apex", "v").alias("v")),
        F.struct(F.col("u").alias("u"), F.col("v").alias("v")),
    )
    per_edge = (
        closed_wedges(edges)
        .select(F.explode(sides).alias("e"))
        .groupBy(F.col("e.u").alias("u"), F.col("e.v").alias("v"))
        .agg(F.count(F.lit(1)).alias("support"))
    )
    return edges.join(per_edge, ["u", "v"], "left").select(
        "u", "v", F.coalesce("support", F.lit(0)).cast("bigint").alias("support")
    )


def wedge_total(edges: DataFrame, order: str) -> DataFrame:
    """One row ``(n_wedges)``: the wedges ``order`` would generate, counted without listing them.

    Each apex with ``k`` partners forms ``k * (k - 1) / 2`` wedges, so the
    total comes from one aggregation over the apex sizes.
    """
    k = wedge_sources(edges, order).groupBy("apex").agg(F.count(F.lit(1)).alias("k"))
    return k.agg(F.coalesce(F.sum(F.expr("k * (k - 1) div 2")), F.lit(0)).alias("n_wedges"))
