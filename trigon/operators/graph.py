"""From directed links to a simple undirected graph and its degrees.

Conventions shared by every graph operator:

* An *arc* ``(src, dst)`` is directed; arcs with a null endpoint are ignored.
* An *edge* ``(u, v)`` is undirected, stored once with ``u < v``; self loops
  never make an edge and repeated arcs make one edge.
* Vertex ids may be numbers or strings. Strings compare as UTF-8 bytes, which
  is Spark's default string ordering.

Operators return lazy DataFrames and cache nothing: the caller decides what to
persist. Every grouping here is an aggregation, so Spark combines rows on the
map side before shuffling and a hub vertex never arrives whole at one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.operators.keyed import join_per_key

ANY = "any"
MUTUAL = "mutual"


def as_arcs(df: DataFrame, src: str, dst: str) -> DataFrame:
    """``(src, dst)`` from two columns of any table, e.g. consecutive items of an order."""
    return df.select(F.col(src).alias("src"), F.col(dst).alias("dst"))


def valid_arcs(arcs: DataFrame) -> DataFrame:
    """``(src, dst)`` of the arcs whose two endpoints are present."""
    return arcs.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")


def out_degree(arcs: DataFrame, distinct: bool = False) -> DataFrame:
    """``(id, out_degree)``: arcs leaving each vertex.

    Repeats and self loops count unless ``distinct``, which counts distinct
    targets instead. The distinct form removes repeated pairs in a first
    aggregation keyed by the whole pair, so a hub's targets are spread over
    many tasks before the per-vertex count.
    """
    a = valid_arcs(arcs)
    if distinct:
        a = a.distinct()
    return a.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degree(arcs: DataFrame) -> DataFrame:
    """``(id, in_degree)``: arcs arriving at each vertex, repeats and loops included."""
    return (
        valid_arcs(arcs)
        .groupBy(F.col("dst").alias("id"))
        .agg(F.count(F.lit(1)).alias("in_degree"))
    )


def _pair_columns():
    return (
        F.least("src", "dst").alias("u"),
        F.greatest("src", "dst").alias("v"),
    )


def edge_directions(arcs: DataFrame) -> DataFrame:
    """``(u, v, has_uv, has_vu)``: each linked pair with the directions seen.

    ``has_uv`` is true when some arc runs from ``u`` to ``v``; ``has_vu`` when
    one runs back. Self loops are dropped.
    """
    a = valid_arcs(arcs).where(F.col("src") != F.col("dst"))
    pairs = a.select(*_pair_columns(), "src", "dst").where(F.col("u").isNotNull() & F.col("v").isNotNull())
    return pairs.groupBy("u", "v").agg(
        F.bool_or(F.col("src") < F.col("dst")).alias("has_uv"),
        F.bool_or(F.col("src") > F.col("dst")).alias("has_vu"),
    )


def undirected_edges(arcs: DataFrame, mode: str = ANY) -> DataFrame:
    """``(u, v)`` with ``u < v``: the simple undirected graph of the arcs.

    ``mode="any"`` makes an edge from one arc in either direction;
    ``mode="mutual"`` needs an arc each way (two copies of one arc are not
    enough).
    """
    if mode == ANY:
        a = valid_arcs(arcs).where(F.col("src") != F.col("dst"))
        # Stating that both ends are present lets every use of the edges (degree
        # counts, joins that would infer it) share one scan and one shuffle.
        pairs = a.select(*_pair_columns()).where(F.col("u").isNotNull() & F.col("v").isNotNull())
        return pairs.distinct()
    if mode == MUTUAL:
        return (
            edge_directions(arcs)
            .where(F.col("has_uv") & F.col("has_vu"))
            .select("u", "v")
        )
    raise ValueError(f"mode must be '{ANY}' or '{MUTUAL}', not {mode!r}")


def degree(edges: DataFrame) -> DataFrame:
    """``(id, degree)``: edges at each vertex that lies on at least one edge."""
    return (
        edges.select(F.explode(F.array("u", "v")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """``(id, nbr)``: both directions of every edge."""
    return edges.select(
        F.explode(
            F.array(
                F.struct(F.col("u").alias("id"), F.col("v").alias("nbr")),
                F.struct(F.col("v").alias("id"), F.col("u").alias("nbr")),
            )
        ).alias("p")
    ).select("p.id", "p.nbr")


def with_degrees(edges: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """Edges with the degree of each end: ``(u, v, du, dv, ...)``.

    Each end is joined to the degree table by its vertex. A hub would make
    one join key hold a large share of the edges, so vertices with over
    ``TASK_ROWS`` edges and more than ``1 / HOT_SHARE`` of all edge ends are looked up in a broadcast copy
    of their degrees (at most ``HOT_SHARE`` rows) and only the others go
    through the shuffle join (see :mod:`trigon.operators.keyed`). The total
    comes from a scalar subquery, so nothing runs until the result is used.
    """
    d = degree(edges) if degrees is None else degrees
    total = d.agg(F.sum("degree")).scalar()
    du = d.select(F.col("id").alias("u"), F.col("degree").alias("du"))
    dv = d.select(F.col("id").alias("v"), F.col("degree").alias("dv"))
    with_u = join_per_key(edges, du, "u", "du", total)
    return join_per_key(with_u, dv, "v", "dv", total)


def oriented_edges(
    edges: DataFrame, degrees: DataFrame | None = None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """``(src, dst, *carry)``: each edge pointed from its lower- to its higher-ranked end.

    Vertices rank by ``(degree, id)``. A vertex then points to at most
    ``sqrt(2m)`` others for ``m`` edges, because every vertex it points to has
    at least its degree; this caps the work of wedge enumeration at
    ``O(m ** 1.5)`` even on graphs with huge hubs. Columns named in ``carry``
    are edge attributes passed through unchanged.
    """
    e = with_degrees(edges.select("u", "v", *carry), degrees)
    low_first = F.col("du") <= F.col("dv")  # ties go to the smaller id, which is u
    return e.select(
        F.when(low_first, F.col("u")).otherwise(F.col("v")).alias("src"),
        F.when(low_first, F.col("v")).otherwise(F.col("u")).alias("dst"),
        *carry,
    )


def oriented_out_degree(edges: DataFrame) -> DataFrame:
    """``(id, degree, out_degree)`` in the degree-oriented graph, zeros included."""
    d = degree(edges)
    outs = (
        oriented_edges(edges, d)
        .groupBy(F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).alias("out_degree"))
    )
    return d.join(outs, "id", "left").select(
        "id", "degree", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree")
    )
