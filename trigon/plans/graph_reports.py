"""Graph reports over the link table ``arcs`` (and ``name_arcs``).

Each report is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` and returns a lazy result. The
``*_SQL`` constants state the same results in plain SQL over views named
after the tables; tests run them in DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trigon.operators import graph as g
from trigon.operators import triangles as t
from trigon.sources.tables import read_arcs, read_name_arcs

# -- shared SQL pieces --------------------------------------------------------

EDGES_CTE = """edges AS (
  SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v
  FROM arcs WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
)"""

MUTUAL_EDGES_CTE = """edges AS (
  SELECT least(src, dst) AS u, greatest(src, dst) AS v
  FROM arcs WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
  GROUP BY 1, 2 HAVING bool_or(src < dst) AND bool_or(src > dst)
)"""

DEGREE_CTE = """deg AS (
  SELECT id, count(*) AS degree FROM (SELECT u AS id FROM edges UNION ALL SELECT v FROM edges) GROUP BY id
)"""

TRIANGLES_CTE = """tri AS (
  SELECT x.u AS a, x.v AS b, y.v AS c
  FROM edges x JOIN edges y ON x.v = y.u JOIN edges z ON z.u = x.u AND z.v = y.v
)"""

ORIENTED_CTE = """oriented AS (
  SELECT CASE WHEN du.degree <= dv.degree THEN e.u ELSE e.v END AS src,
         CASE WHEN du.degree <= dv.degree THEN e.v ELSE e.u END AS dst
  FROM edges e JOIN deg du ON du.id = e.u JOIN deg dv ON dv.id = e.v
)"""


def _edges(spark: SparkSession, tables_dir: str, mode: str = g.ANY) -> DataFrame:
    return g.undirected_edges(read_arcs(spark, tables_dir), mode)


def _ranked(df: DataFrame, order: list, limit: int) -> DataFrame:
    """Sort by ``order``, keep ``limit`` rows, and number them from 1.

    The numbering window has no partitioning, which is safe only because it
    sees at most ``limit`` rows.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# -- degrees ------------------------------------------------------------------


def out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arcs leaving each vertex, repeats and self loops included."""
    return g.out_degree(read_arcs(spark, tables_dir))


OUT_DEGREE_SQL = """
SELECT src AS id, count(*) AS out_degree FROM arcs
WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src
"""


def out_degree_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct targets of each vertex; a self loop counts the vertex itself."""
    return g.out_degree(read_arcs(spark, tables_dir), distinct=True)


OUT_DEGREE_DISTINCT_SQL = """
SELECT src AS id, count(DISTINCT dst) AS out_degree FROM arcs
WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src
"""


def in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arcs arriving at each vertex, repeats and self loops included."""
    return g.in_degree(read_arcs(spark, tables_dir))


IN_DEGREE_SQL = """
SELECT dst AS id, count(*) AS in_degree FROM arcs
WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY dst
"""


def degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undirected edges at each vertex on at least one edge."""
    return g.degree(_edges(spark, tables_dir))


DEGREE_SQL = f"WITH {EDGES_CTE}, {DEGREE_CTE} SELECT id, degree FROM deg"


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vertices have each undirected degree."""
    return (
        g.degree(_edges(spark, tables_dir))
        .groupBy("degree")
        .agg(F.count(F.lit(1)).alias("n_vertices"))
    )


DEGREE_DISTRIBUTION_SQL = f"""
WITH {EDGES_CTE}, {DEGREE_CTE}
SELECT degree, count(*) AS n_vertices FROM deg GROUP BY degree
"""


def out_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many source vertices have each raw out-degree."""
    return (
        g.out_degree(read_arcs(spark, tables_dir))
        .groupBy("out_degree")
        .agg(F.count(F.lit(1)).alias("n_vertices"))
    )


OUT_DEGREE_DISTRIBUTION_SQL = f"""
SELECT out_degree, count(*) AS n_vertices FROM ({OUT_DEGREE_SQL}) GROUP BY out_degree
"""


def top_out_degree(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` vertices with most outgoing arcs, ties by smaller id.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one
    small merge, so no full sort of the degrees happens.
    """
    d = g.out_degree(read_arcs(spark, tables_dir))
    return _ranked(d, [F.col("out_degree").desc(), F.col("id").asc()], k).select(
        "rank", "id", "out_degree"
    )


TOP_OUT_DEGREE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY out_degree DESC, id) AS INTEGER) AS rank, id, out_degree
FROM ({OUT_DEGREE_SQL}) ORDER BY out_degree DESC, id LIMIT 100
"""


# -- undirected graph -----------------------------------------------------------


def undirected_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One edge per linked pair, ``u < v``, no loops or repeats."""
    return _edges(spark, tables_dir)


UNDIRECTED_EDGES_SQL = f"WITH {EDGES_CTE} SELECT u, v FROM edges"


def undirected_edges_mutual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs linked in both directions."""
    return _edges(spark, tables_dir, g.MUTUAL)


UNDIRECTED_EDGES_MUTUAL_SQL = f"WITH {MUTUAL_EDGES_CTE} SELECT u, v FROM edges"


def oriented_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each edge pointed from its lower- to its higher-ranked end by ``(degree, id)``."""
    return g.oriented_edges(_edges(spark, tables_dir))


ORIENTED_EDGES_SQL = f"WITH {EDGES_CTE}, {DEGREE_CTE}, {ORIENTED_CTE} SELECT src, dst FROM oriented"


def oriented_out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree of each vertex in the degree-oriented graph, with its degree."""
    return g.oriented_out_degree(_edges(spark, tables_dir))


ORIENTED_OUT_DEGREE_SQL = f"""
WITH {EDGES_CTE}, {DEGREE_CTE}, {ORIENTED_CTE}
SELECT d.id, d.degree, CAST(coalesce(o.n, 0) AS BIGINT) AS out_degree
FROM deg d LEFT JOIN (SELECT src, count(*) AS n FROM oriented GROUP BY src) o ON o.src = d.id
"""


# -- wedges and virtual edges ----------------------------------------------------


def virtual_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wedges per pair through a lower-ranked (by degree, id) shared neighbour."""
    return t.virtual_edges(_edges(spark, tables_dir), t.DEGREE)


VIRTUAL_EDGES_SQL = f"""
WITH {EDGES_CTE}, {DEGREE_CTE}, {ORIENTED_CTE},
w AS (SELECT least(x.dst, y.dst) AS u, greatest(x.dst, y.dst) AS v
      FROM oriented x JOIN oriented y ON x.src = y.src AND x.dst < y.dst),
c AS (SELECT u, v, count(*) AS n_wedges FROM w GROUP BY u, v)
SELECT c.u, c.v, c.n_wedges, e.u IS NOT NULL AS is_edge
FROM c LEFT JOIN edges e ON e.u = c.u AND e.v = c.v
"""


def virtual_edges_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wedges per pair through a shared neighbour with a smaller id than both."""
    return t.virtual_edges(_edges(spark, tables_dir), t.ID)


VIRTUAL_EDGES_BY_ID_SQL = f"""
WITH {EDGES_CTE},
c AS (SELECT x.v AS u, y.v AS v, count(*) AS n_wedges
      FROM edges x JOIN edges y ON x.u = y.u AND x.v < y.v GROUP BY 1, 2)
SELECT c.u, c.v, c.n_wedges, e.u IS NOT NULL AS is_edge
FROM c LEFT JOIN edges e ON e.u = c.u AND e.v = c.v
"""


def common_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common-neighbour counts for every pair with at least one, flagged when linked."""
    return t.virtual_edges(_edges(spark, tables_dir), t.NONE)


COMMON_NEIGHBOURS_SQL = f"""
WITH {EDGES_CTE},
adj AS (SELECT u AS id, v AS nbr FROM edges UNION ALL SELECT v, u FROM edges),
c AS (SELECT x.nbr AS u, y.nbr AS v, count(*) AS n_wedges
      FROM adj x JOIN adj y ON x.id = y.id AND x.nbr < y.nbr GROUP BY 1, 2)
SELECT c.u, c.v, c.n_wedges, e.u IS NOT NULL AS is_edge
FROM c LEFT JOIN edges e ON e.u = c.u AND e.v = c.v
"""


def wedge_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wedge totals under no, id and degree ordering, beside the triangle count."""
    e = _edges(spark, tables_dir)
    parts = [
        t.wedge_total(e, t.NONE).withColumnRenamed("n_wedges", "wedges_none"),
        t.wedge_total(e, t.ID).withColumnRenamed("n_wedges", "wedges_id"),
        t.wedge_total(e, t.DEGREE).withColumnRenamed("n_wedges", "wedges_degree"),
        t.triangle_count(e),
    ]
    return one_row(parts, ["wedges_none", "wedges_id", "wedges_degree", "n_triangles"])


WEDGE_TOTALS_SQL = f"""
WITH {EDGES_CTE}, {DEGREE_CTE}, {ORIENTED_CTE}, {TRIANGLES_CTE}
SELECT
  CAST((SELECT coalesce(sum(degree * (degree - 1) // 2), 0) FROM deg) AS BIGINT) AS wedges_none,
  CAST((SELECT coalesce(sum(k * (k - 1) // 2), 0) FROM (SELECT count(*) AS k FROM edges GROUP BY u)) AS BIGINT)
    AS wedges_id,
  CAST((SELECT coalesce(sum(k * (k - 1) // 2), 0) FROM (SELECT count(*) AS k FROM oriented GROUP BY src)) AS BIGINT)
    AS wedges_degree,
  (SELECT count(*) FROM tri) AS n_triangles
"""


def one_row(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    """Combine single-row aggregates into one row without a join.

    The rows are stacked with missing columns as null and folded by ``max``,
    which keeps every value since each column is set in exactly one part.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


# -- triangles ----------------------------------------------------------------


def triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact triangle count of the undirected link graph."""
    return t.triangle_count(_edges(spark, tables_dir))


TRIANGLE_COUNT_SQL = f"WITH {EDGES_CTE}, {TRIANGLES_CTE} SELECT count(*) AS n_triangles FROM tri"


def triangle_count_mutual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles whose three pairs are each linked both ways."""
    return t.triangle_count(_edges(spark, tables_dir, g.MUTUAL))


TRIANGLE_COUNT_MUTUAL_SQL = f"WITH {MUTUAL_EDGES_CTE}, {TRIANGLES_CTE} SELECT count(*) AS n_triangles FROM tri"


def triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every triangle once, as ``a < b < c``."""
    return t.triangles(_edges(spark, tables_dir))


TRIANGLES_SQL = f"WITH {EDGES_CTE}, {TRIANGLES_CTE} SELECT a, b, c FROM tri"


def triangles_mutual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every triangle of pairs linked both ways, once."""
    return t.triangles(_edges(spark, tables_dir, g.MUTUAL))


TRIANGLES_MUTUAL_SQL = f"WITH {MUTUAL_EDGES_CTE}, {TRIANGLES_CTE} SELECT a, b, c FROM tri"


def vertex_triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles at each vertex on an edge, with its degree."""
    return t.vertex_triangles(_edges(spark, tables_dir))


VERTEX_TRIANGLES_CTE = f"""{EDGES_CTE}, {DEGREE_CTE}, {TRIANGLES_CTE},
vt AS (
  SELECT d.id, d.degree, CAST(coalesce(n.n, 0) AS BIGINT) AS n_triangles
  FROM deg d LEFT JOIN (
    SELECT id, count(*) AS n FROM (SELECT a AS id FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri)
    GROUP BY id
  ) n ON n.id = d.id
)"""

VERTEX_TRIANGLE_COUNT_SQL = f"WITH {VERTEX_TRIANGLES_CTE} SELECT id, degree, n_triangles FROM vt"


def edge_triangle_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles containing each undirected edge."""
    return t.edge_support(_edges(spark, tables_dir))


EDGE_TRIANGLE_SUPPORT_SQL = f"""
WITH {EDGES_CTE}, {TRIANGLES_CTE},
s AS (SELECT u, v, count(*) AS n FROM (
        SELECT a AS u, b AS v FROM tri UNION ALL SELECT a, c FROM tri UNION ALL SELECT b, c FROM tri)
      GROUP BY u, v)
SELECT e.u, e.v, CAST(coalesce(s.n, 0) AS BIGINT) AS support
FROM edges e LEFT JOIN s ON s.u = e.u AND s.v = e.v
"""


def local_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each vertex's neighbour pairs that are linked; null below degree 2."""
    vt = t.vertex_triangles(_edges(spark, tables_dir))
    return vt.select(
        "id",
        "degree",
        "n_triangles",
        F.when(
            F.col("degree") >= 2,
            2.0 * F.col("n_triangles") / (F.col("degree") * (F.col("degree") - 1)),
        ).alias("clustering"),
    )


LOCAL_CLUSTERING_SQL = f"""
WITH {VERTEX_TRIANGLES_CTE}
SELECT id, degree, n_triangles,
       CASE WHEN degree >= 2 THEN 2.0 * n_triangles / (degree * (degree - 1)) END AS clustering
FROM vt
"""


def average_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean local clustering over vertices on an edge, degree-1 vertices counting 0."""
    vt = t.vertex_triangles(_edges(spark, tables_dir))
    coeff = F.when(
        F.col("degree") >= 2,
        2.0 * F.col("n_triangles") / (F.col("degree") * (F.col("degree") - 1)),
    ).otherwise(F.lit(0.0))
    return vt.agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.avg(coeff).alias("avg_clustering"),
    )


AVERAGE_CLUSTERING_SQL = f"""
WITH {VERTEX_TRIANGLES_CTE}
SELECT count(*) AS n_vertices,
       avg(CASE WHEN degree >= 2 THEN 2.0 * n_triangles / (degree * (degree - 1)) ELSE 0.0 END) AS avg_clustering
FROM vt
"""


def global_transitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three times the triangles over the connected triples."""
    e = _edges(spark, tables_dir)
    triples = t.wedge_total(e, t.NONE).withColumnRenamed("n_wedges", "n_triples")
    row = one_row([t.triangle_count(e), triples], ["n_triangles", "n_triples"])
    return row.select(
        "n_triangles",
        "n_triples",
        F.when(F.col("n_triples") > 0, 3.0 * F.col("n_triangles") / F.col("n_triples")).alias(
            "transitivity"
        ),
    )


GLOBAL_TRANSITIVITY_SQL = f"""
WITH {EDGES_CTE}, {DEGREE_CTE}, {TRIANGLES_CTE},
x AS (SELECT (SELECT count(*) FROM tri) AS n_triangles,
             CAST((SELECT coalesce(sum(degree * (degree - 1) // 2), 0) FROM deg) AS BIGINT) AS n_triples)
SELECT n_triangles, n_triples,
       CASE WHEN n_triples > 0 THEN 3.0 * n_triangles / n_triples END AS transitivity
FROM x
"""


def top_triangle_vertices(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` vertices in most triangles, ties by smaller id."""
    vt = t.vertex_triangles(_edges(spark, tables_dir))
    return _ranked(vt, [F.col("n_triangles").desc(), F.col("id").asc()], k).select(
        "rank", "id", "n_triangles", "degree"
    )


TOP_TRIANGLE_VERTICES_SQL = f"""
WITH {VERTEX_TRIANGLES_CTE}
SELECT CAST(row_number() OVER (ORDER BY n_triangles DESC, id) AS INTEGER) AS rank, id, n_triangles, degree
FROM vt ORDER BY n_triangles DESC, id LIMIT 100
"""


TRIANGLE_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def triangle_count_as_of(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = TRIANGLE_CUTOFF
) -> DataFrame:
    """Edges and triangles of the graph loaded strictly before ``cutoff``.

    The cutoff is a plain filter on ``loaded_at``, which the Parquet scan
    receives as a pushed predicate.
    """
    arcs = read_arcs(spark, tables_dir).where(F.col("loaded_at") < F.lit(cutoff))
    e = g.undirected_edges(arcs)
    n_edges = e.agg(F.count(F.lit(1)).alias("n_edges"))
    row = one_row([n_edges, t.triangle_count(e)], ["n_edges", "n_triangles"])
    return row.select(F.lit(cutoff).alias("cutoff"), "n_edges", "n_triangles")


TRIANGLE_COUNT_AS_OF_SQL = """
WITH edges AS (
  SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM arcs
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
    AND loaded_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
), tri AS (
  SELECT x.u FROM edges x JOIN edges y ON x.v = y.u JOIN edges z ON z.u = x.u AND z.v = y.v
)
SELECT TIMESTAMPTZ '2026-04-01 00:00:00+00' AS cutoff,
       (SELECT count(*) FROM edges) AS n_edges, (SELECT count(*) FROM tri) AS n_triangles
"""


def name_triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles among string-named vertices, names compared as exact bytes."""
    return t.triangle_count(g.undirected_edges(read_name_arcs(spark, tables_dir)))


NAME_TRIANGLE_COUNT_SQL = (
    f"WITH {EDGES_CTE.replace('FROM arcs', 'FROM name_arcs')}, {TRIANGLES_CTE} "
    "SELECT count(*) AS n_triangles FROM tri"
)


def name_triangle_count_mutual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles among string-named vertices whose pairs are linked both ways."""
    return t.triangle_count(g.undirected_edges(read_name_arcs(spark, tables_dir), g.MUTUAL))


NAME_TRIANGLE_COUNT_MUTUAL_SQL = (
    f"WITH {MUTUAL_EDGES_CTE.replace('FROM arcs', 'FROM name_arcs')}, {TRIANGLES_CTE} "
    "SELECT count(*) AS n_triangles FROM tri"
)


# -- reciprocity and profile -------------------------------------------------------


def reciprocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of distinct directed links whose reverse also exists."""
    d = g.edge_directions(read_arcs(spark, tables_dir))
    both = F.col("has_uv") & F.col("has_vu")
    return d.agg(
        F.coalesce(F.sum(F.col("has_uv").cast("bigint") + F.col("has_vu").cast("bigint")), F.lit(0)).alias(
            "n_pairs"
        ),
        (2 * F.count_if(both)).alias("n_reciprocated"),
    ).select(
        "n_pairs",
        "n_reciprocated",
        F.when(F.col("n_pairs") > 0, F.col("n_reciprocated") / F.col("n_pairs")).alias("reciprocity"),
    )


RECIPROCITY_SQL = """
WITH p AS (SELECT DISTINCT src, dst FROM arcs WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
r AS (SELECT count(*) AS n_pairs,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p q WHERE q.src = p.dst AND q.dst = p.src)) AS n_reciprocated
      FROM p)
SELECT n_pairs, n_reciprocated, CASE WHEN n_pairs > 0 THEN n_reciprocated / n_pairs END AS reciprocity FROM r
"""


def vertex_reciprocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source vertex: distinct out-neighbours and how many link back.

    Each linked pair already knows both of its directions, so the per-vertex
    figures come from one aggregation instead of a self-join.
    """
    d = g.edge_directions(read_arcs(spark, tables_dir))
    both = F.col("has_uv") & F.col("has_vu")
    sides = F.array(
        F.struct(F.col("u").alias("id"), F.col("has_uv").alias("out"), both.alias("back")),
        F.struct(F.col("v").alias("id"), F.col("has_vu").alias("out"), both.alias("back")),
    )
    per_vertex = (
        d.select(F.explode(sides).alias("s"))
        .where(F.col("s.out"))
        .groupBy(F.col("s.id").alias("id"))
        .agg(F.count(F.lit(1)).alias("n_out"), F.count_if(F.col("s.back")).alias("n_back"))
    )
    return per_vertex.select("id", "n_out", "n_back", (F.col("n_back") / F.col("n_out")).alias("share"))


VERTEX_RECIPROCITY_SQL = """
WITH p AS (SELECT DISTINCT src, dst FROM arcs WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
SELECT src AS id, count(*) AS n_out,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p q WHERE q.src = p.dst AND q.dst = p.src)) AS n_back,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p q WHERE q.src = p.dst AND q.dst = p.src)) / count(*) AS share
FROM p GROUP BY src
"""


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the raw link table."""
    arcs = read_arcs(spark, tables_dir)
    src, dst = F.col("src"), F.col("dst")
    row_stats = arcs.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(src.isNull() | dst.isNull()).alias("n_null_endpoint"),
        F.count_if(src == dst).alias("n_self_loops"),
    )
    distinct_rows = arcs.distinct().agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    vertices = (
        arcs.select(F.explode(F.array("src", "dst")).alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
        .agg(F.count(F.lit(1)).alias("n_vertices"))
    )
    directions = g.edge_directions(arcs)
    edge_stats = directions.agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.count_if(F.col("has_uv") & F.col("has_vu")).alias("n_mutual_edges"),
    )
    max_degree = g.degree(directions.select("u", "v")).agg(F.max("degree").alias("max_degree"))
    max_out = g.out_degree(arcs).agg(F.max("out_degree").alias("max_out_degree"))
    row = one_row(
        [row_stats, distinct_rows, vertices, edge_stats, max_degree, max_out],
        [
            "n_rows",
            "n_null_endpoint",
            "n_self_loops",
            "n_distinct_rows",
            "n_vertices",
            "n_edges",
            "n_mutual_edges",
            "max_degree",
            "max_out_degree",
        ],
    )
    return row.select(
        "n_rows",
        "n_null_endpoint",
        "n_self_loops",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeated_rows"),
        "n_vertices",
        "n_edges",
        "n_mutual_edges",
        F.coalesce("max_degree", F.lit(0)).cast("bigint").alias("max_degree"),
        F.coalesce("max_out_degree", F.lit(0)).cast("bigint").alias("max_out_degree"),
    )


GRAPH_SUMMARY_SQL = f"""
WITH {EDGES_CTE}, {DEGREE_CTE}
SELECT
  (SELECT count(*) FROM arcs) AS n_rows,
  (SELECT count(*) FROM arcs WHERE src IS NULL OR dst IS NULL) AS n_null_endpoint,
  (SELECT count(*) FROM arcs WHERE src = dst) AS n_self_loops,
  (SELECT count(*) FROM arcs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM arcs)) AS n_repeated_rows,
  (SELECT count(DISTINCT id) FROM (SELECT src AS id FROM arcs UNION ALL SELECT dst FROM arcs)) AS n_vertices,
  (SELECT count(*) FROM edges) AS n_edges,
  (SELECT count(*) FROM (
     SELECT least(src, dst), greatest(src, dst) FROM arcs
     WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
     GROUP BY 1, 2 HAVING bool_or(src < dst) AND bool_or(src > dst))) AS n_mutual_edges,
  CAST((SELECT coalesce(max(degree), 0) FROM deg) AS BIGINT) AS max_degree,
  CAST((SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM arcs
        WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src)) AS BIGINT) AS max_out_degree
"""


def clustering_by_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean local clustering of the vertices of each degree (2 or more).

    How clustering falls as degree grows tells hierarchical, hub-and-spoke
    graphs from ones whose triangles are spread evenly.
    """
    vt = t.vertex_triangles(_edges(spark, tables_dir)).where(F.col("degree") >= 2)
    coeff = 2.0 * F.col("n_triangles") / (F.col("degree") * (F.col("degree") - 1))
    return vt.groupBy("degree").agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.avg(coeff).alias("avg_clustering"),
    )


CLUSTERING_BY_DEGREE_SQL = f"""
WITH {VERTEX_TRIANGLES_CTE}
SELECT degree, count(*) AS n_vertices, avg(2.0 * n_triangles / (degree * (degree - 1))) AS avg_clustering
FROM vt WHERE degree >= 2 GROUP BY degree
"""
