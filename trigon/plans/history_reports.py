"""Reports over when links were observed and loaded, per UTC day.

Days are UTC calendar dates of ``seen_at`` (observation) or ``loaded_at``
(load). Per-day results hold one row per day, so running totals over them
use a window over at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trigon.functions.time import MICROS_PER_DAY, utc_date, whole_seconds_between
from trigon.operators import graph as g
from trigon.operators import triangles as t
from trigon.sources.tables import read_arcs


def _stack(parts: list[DataFrame], key: str, columns: list[str]) -> DataFrame:
    """Merge per-key aggregates that each set some columns; missing counts become 0."""
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.groupBy(key).agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in columns])


def daily_arc_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of observation: rows, distinct rows and distinct linked pairs.

    One aggregation keyed by the whole row (nulls equal) gives each distinct
    row its multiplicity; the three figures come from that, so the link table
    is scanned once.
    """
    arcs = read_arcs(spark, tables_dir)
    rows = arcs.groupBy(utc_date("seen_at").alias("day"), *arcs.columns).agg(F.count(F.lit(1)).alias("_mult"))
    per_day = rows.groupBy("day").agg(
        F.sum("_mult").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")
    )
    valid = F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    pairs = (
        rows.where(valid)
        .select("day", "src", "dst")
        .distinct()
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_pairs"))
    )
    return _stack([per_day, pairs], "day", ["n_rows", "n_distinct_rows", "n_pairs"])


DAILY_ARC_COUNTS_SQL = """
WITH a AS (SELECT CAST(seen_at AT TIME ZONE 'UTC' AS DATE) AS day, * FROM arcs)
SELECT day, count(*) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst, seen_at, loaded_at, batch_id FROM a b
                         WHERE b.day IS NOT DISTINCT FROM a.day)) AS n_distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM a b WHERE b.day IS NOT DISTINCT FROM a.day
                         AND src IS NOT NULL AND dst IS NOT NULL AND src <> dst)) AS n_pairs
FROM a GROUP BY day
"""


def first_sightings(arcs: DataFrame) -> DataFrame:
    """``(u, v, first_seen_at)``: each edge with its earliest non-null ``seen_at``."""
    a = arcs.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    pairs = a.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"), "seen_at")
    # Both ends are present; saying so keeps every use of these edges on one shared shuffle.
    pairs = pairs.where(F.col("u").isNotNull() & F.col("v").isNotNull())
    return pairs.groupBy("u", "v").agg(F.min("seen_at").alias("first_seen_at"))


def _with_running_total(per_day: DataFrame, count: str, total: str) -> DataFrame:
    # One row per calendar day: the window's single partition stays small.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn(total, F.sum(count).over(running))


def daily_new_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges by the UTC day they were first observed, with a running total."""
    edges = first_sightings(read_arcs(spark, tables_dir)).where(F.col("first_seen_at").isNotNull())
    per_day = edges.groupBy(utc_date("first_seen_at").alias("day")).agg(F.count(F.lit(1)).alias("n_new_edges"))
    return _with_running_total(per_day, "n_new_edges", "n_edges_to_date")


DAILY_NEW_EDGES_SQL = """
WITH e AS (
  SELECT least(src, dst) AS u, greatest(src, dst) AS v, min(seen_at) AS f FROM arcs
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY 1, 2),
d AS (SELECT CAST(f AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n FROM e WHERE f IS NOT NULL GROUP BY 1)
SELECT day, n AS n_new_edges, CAST(sum(n) OVER (ORDER BY day) AS BIGINT) AS n_edges_to_date FROM d
"""


def late_arc_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC load day: rows, rows loaded over a day after observation, untimed rows, longest delay."""
    arcs = read_arcs(spark, tables_dir)
    delay_micros = F.unix_micros("loaded_at") - F.unix_micros("seen_at")
    return arcs.groupBy(utc_date("loaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("seen_at").isNotNull() & (delay_micros > MICROS_PER_DAY)).alias("n_late"),
        F.count_if(F.col("seen_at").isNull()).alias("n_untimed"),
        F.max(whole_seconds_between("seen_at", "loaded_at")).alias("max_delay_seconds"),
    )


LATE_ARC_REPORT_SQL = """
SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rows,
  count(*) FILTER (WHERE seen_at IS NOT NULL AND loaded_at - seen_at > INTERVAL 24 HOUR) AS n_late,
  count(*) FILTER (WHERE seen_at IS NULL) AS n_untimed,
  CAST(max(floor((epoch_us(loaded_at) - epoch_us(seen_at)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM arcs GROUP BY 1
"""


def triangle_closures_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles by the UTC day their last edge was first observed, with a running total.

    Each edge's first sighting rides along the wedge join, so a triangle
    knows all three without being joined back to the edge table.
    """
    edges = first_sightings(read_arcs(spark, tables_dir))
    tri = t.closed_wedges_with(edges, ("first_seen_at",))
    times = [F.col("first_seen_at_l"), F.col("first_seen_at_r"), F.col("first_seen_at_c")]
    timed = tri.where(times[0].isNotNull() & times[1].isNotNull() & times[2].isNotNull())
    per_day = timed.groupBy(utc_date(F.greatest(*times)).alias("day")).agg(
        F.count(F.lit(1)).alias("n_closed")
    )
    return _with_running_total(per_day, "n_closed", "n_triangles_to_date")


TRIANGLE_CLOSURES_BY_DAY_SQL = """
WITH e AS (
  SELECT least(src, dst) AS u, greatest(src, dst) AS v, min(seen_at) AS f FROM arcs
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY 1, 2),
tri AS (
  SELECT greatest(x.f, y.f, z.f) AS closed
  FROM e x JOIN e y ON x.v = y.u JOIN e z ON z.u = x.u AND z.v = y.v
  WHERE x.f IS NOT NULL AND y.f IS NOT NULL AND z.f IS NOT NULL),
d AS (SELECT CAST(closed AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n FROM tri GROUP BY 1)
SELECT day, n AS n_closed, CAST(sum(n) OVER (ORDER BY day) AS BIGINT) AS n_triangles_to_date FROM d
"""


def directed_triangle_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles by number of mutual sides and whether their arcs form a directed cycle."""
    d = g.edge_directions(read_arcs(spark, tables_dir))
    tri = t.closed_wedges_with(d, ("has_uv", "has_vu"))
    apex, u, v = F.col("apex"), F.col("u"), F.col("v")

    def arc(x_is_low: F.Column, side: str, forward: bool) -> F.Column:
        """Whether the side's arc runs from its first-named end to its second."""
        low_to_high, high_to_low = F.col(f"has_uv_{side}"), F.col(f"has_vu_{side}")
        if forward:
            return F.when(x_is_low, low_to_high).otherwise(high_to_low)
        return F.when(x_is_low, high_to_low).otherwise(low_to_high)

    # Sides: l = apex-u, r = apex-v, c = u-v with u < v.
    apex_to_u, u_to_apex = arc(apex < u, "l", True), arc(apex < u, "l", False)
    apex_to_v, v_to_apex = arc(apex < v, "r", True), arc(apex < v, "r", False)
    u_to_v, v_to_u = F.col("has_uv_c"), F.col("has_vu_c")
    cycle = (apex_to_u & u_to_v & v_to_apex) | (apex_to_v & v_to_u & u_to_apex)
    n_mutual = sum(
        (F.col(f"has_uv_{s}") & F.col(f"has_vu_{s}")).cast("int") for s in ("l", "r", "c")
    )
    return tri.groupBy(n_mutual.alias("n_mutual"), cycle.alias("has_cycle")).agg(
        F.count(F.lit(1)).alias("n_triangles")
    )


DIRECTED_TRIANGLE_TYPES_SQL = """
WITH p AS (SELECT DISTINCT src, dst FROM arcs WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
e AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM p),
tri AS (SELECT x.u AS a, x.v AS b, y.v AS c FROM e x JOIN e y ON x.v = y.u JOIN e z ON z.u = x.u AND z.v = y.v),
f AS (SELECT a, b, c,
  EXISTS (SELECT 1 FROM p WHERE src = a AND dst = b) AS ab, EXISTS (SELECT 1 FROM p WHERE src = b AND dst = a) AS ba,
  EXISTS (SELECT 1 FROM p WHERE src = b AND dst = c) AS bc, EXISTS (SELECT 1 FROM p WHERE src = c AND dst = b) AS cb,
  EXISTS (SELECT 1 FROM p WHERE src = a AND dst = c) AS ac, EXISTS (SELECT 1 FROM p WHERE src = c AND dst = a) AS ca
  FROM tri)
SELECT CAST((ab AND ba)::INT + (bc AND cb)::INT + (ac AND ca)::INT AS INTEGER) AS n_mutual,
       (ab AND bc AND ca) OR (ac AND cb AND ba) AS has_cycle, count(*) AS n_triangles
FROM f GROUP BY 1, 2
"""


def triangles_closed_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles by the load batch that closed them, with a running total.

    An edge arrives with the first load batch holding one of its rows; a
    triangle closes with the latest of its three edges' batches. This tells
    which loads add the most structure to the graph.
    """
    arcs = read_arcs(spark, tables_dir)
    a = arcs.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    pairs = a.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"), "batch_id")
    pairs = pairs.where(F.col("u").isNotNull() & F.col("v").isNotNull())
    edges = pairs.groupBy("u", "v").agg(F.min("batch_id").alias("first_batch"))
    tri = t.closed_wedges_with(edges, ("first_batch",))
    closing = F.greatest("first_batch_l", "first_batch_r", "first_batch_c")
    per_batch = tri.groupBy(closing.alias("batch_id")).agg(F.count(F.lit(1)).alias("n_closed"))
    # One row per load batch that closed a triangle: a small, bounded window.
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.withColumn("n_triangles_to_date", F.sum("n_closed").over(running))


TRIANGLES_CLOSED_BY_BATCH_SQL = """
WITH e AS (
  SELECT least(src, dst) AS u, greatest(src, dst) AS v, min(batch_id) AS b FROM arcs
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY 1, 2),
tri AS (SELECT greatest(x.b, y.b, z.b) AS batch_id
        FROM e x JOIN e y ON x.v = y.u JOIN e z ON z.u = x.u AND z.v = y.v),
c AS (SELECT batch_id, count(*) AS n_closed FROM tri GROUP BY 1)
SELECT batch_id, n_closed, CAST(sum(n_closed) OVER (ORDER BY batch_id) AS BIGINT) AS n_triangles_to_date FROM c
"""
