"""The four-stage triangle job: out-degrees, undirected graph, virtual edges, triangle count.

Stages run in this order, each stored as its own dataset under the job
folder, and a failing stage stops the ones after it:

1. ``out_degree``: arcs leaving each vertex, from the arcs.
2. ``undirected_edges``: the simple undirected graph, from the arcs.
3. ``virtual_edges``: degree-ordered wedges per pair, from the stored edges.
4. ``triangle_count``: the wedges of stage 3 whose pair is an edge.

Later stages read earlier stages back from storage, so the arcs are scanned
twice in all, each stage's lineage is cut at the stage boundary, and an
executor lost in stage 4 never sends Spark back to the raw arcs.

Each stage writes into a fresh ``attempt-*`` folder under
``<job>/<stage>/``. A stage is complete when one of its attempts holds
Spark's ``_SUCCESS`` marker. With ``resume=True`` completed stages are reused
and interrupted attempts are ignored, never read; without it, any existing
stage folder is refused so a finished run is never overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.operators import graph as g
from trigon.operators import triangles as t
from trigon.session import new_work_dir
from trigon.sources import storage
from trigon.sources.edge_list import STRING_IDS, parse_edge_list
from trigon.sources.tables import read_arcs, read_edge_lines

STAGES = ("out_degree", "undirected_edges", "virtual_edges", "triangle_count")


class StageExistsError(FileExistsError):
    """A stage dataset already exists and the job was not asked to resume."""


def _summaries() -> dict[str, Callable[[DataFrame], DataFrame]]:
    def rows_and(total: F.Column) -> Callable[[DataFrame], DataFrame]:
        return lambda df: df.agg(
            F.count(F.lit(1)).alias("n_rows"), F.coalesce(total, F.lit(0)).cast("bigint").alias("total")
        )

    return {
        "out_degree": rows_and(F.sum("out_degree")),
        "undirected_edges": rows_and(F.count(F.lit(1))),
        "virtual_edges": rows_and(F.sum("n_wedges")),
        "triangle_count": lambda df: df.select(F.lit(1).cast("bigint").alias("n_rows"), F.col("n_triangles").alias("total")),
    }


def _closing_total(virtual: DataFrame, order: str) -> DataFrame:
    """Triangles from virtual edges: each closes once per wedge, or three times without ordering."""
    closing = F.coalesce(F.sum(F.when(F.col("is_edge"), F.col("n_wedges"))), F.lit(0))
    if order == t.NONE:
        closing = F.expr("coalesce(sum(CASE WHEN is_edge THEN n_wedges END), 0) div 3")
    return virtual.agg(closing.cast("bigint").alias("n_triangles"))


def _stage_frames(
    arcs: DataFrame, read_stage: Callable[[str], DataFrame], mode: str = g.ANY, order: str = t.DEGREE
):
    """How each stage is computed from the stages before it."""
    return {
        "out_degree": lambda: g.out_degree(arcs),
        "undirected_edges": lambda: g.undirected_edges(arcs, mode),
        "virtual_edges": lambda: t.virtual_edges(read_stage("undirected_edges"), order),
        "triangle_count": lambda: _closing_total(read_stage("virtual_edges"), order),
    }


def triangle_stages(arcs: DataFrame, mode: str = g.ANY, order: str = t.DEGREE) -> dict[str, DataFrame]:
    """The four stages as lazy DataFrames, without storing anything.

    ``mode`` chooses the undirected graph (``"any"`` or ``"mutual"``) and
    ``order`` the wedges of the virtual edges; the triangle count is the same
    for every order. The caller may persist ``undirected_edges``, which feeds
    the later stages.
    """
    frames: dict[str, DataFrame] = {}
    build = _stage_frames(g.valid_arcs(arcs), frames.__getitem__, mode, order)
    for stage in STAGES:
        frames[stage] = build[stage]()
    return frames


def write_stages(frames: dict[str, DataFrame], path: str, fmt: str = "parquet") -> None:
    """Store each stage frame as ``path/<stage>``: Parquet, or ``"tsv"`` for tab-separated text with a header.

    Every folder must be new; an existing one is refused.
    """
    for stage in STAGES:
        writer = frames[stage].write.mode("errorifexists")
        if fmt == "parquet":
            writer.parquet(f"{path}/{stage}")
        elif fmt == "tsv":
            writer.option("sep", "\t").option("header", "true").csv(f"{path}/{stage}")
        else:
            raise ValueError(f"fmt must be 'parquet' or 'tsv', not {fmt!r}")


def completed_attempt(spark: SparkSession, job_dir: str, stage: str) -> str | None:
    """The committed attempt folder of ``stage``, or None if it never finished."""
    done = storage.committed_subfolders(spark, f"{job_dir}/{stage}")
    return done[0] if done else None


def run_triangle_stages(
    spark: SparkSession,
    arcs: DataFrame,
    job_dir: str,
    resume: bool = False,
    until: str | None = None,
    mode: str = g.ANY,
    order: str = t.DEGREE,
) -> DataFrame:
    """Run the stages on ``arcs (src, dst)``, store each, and return ``(stage, n_rows, total)``.

    ``until`` stops after the named stage, leaving later stages for a later
    call with ``resume=True``. Rows with a null endpoint are dropped.
    ``mode`` and ``order`` are as in :func:`triangle_stages`.
    """
    if until is not None and until not in STAGES:
        raise ValueError(f"until must be one of {STAGES}")
    arcs = g.valid_arcs(arcs)
    stored: dict[str, str] = {}

    def read_stage(name: str) -> DataFrame:
        return spark.read.parquet(stored[name])

    frames = _stage_frames(arcs, read_stage, mode, order)
    for stage in STAGES:
        stage_dir = f"{job_dir}/{stage}"
        done = completed_attempt(spark, job_dir, stage)
        if done is not None and resume:
            stored[stage] = done
        else:
            if not resume and storage.exists(spark, stage_dir):
                raise StageExistsError(f"stage dataset already exists: {stage_dir}")
            attempt = f"{stage_dir}/attempt-{uuid.uuid4().hex[:12]}"
            frames[stage]().write.mode("errorifexists").parquet(attempt)
            stored[stage] = attempt
        if stage == until:
            break
    summaries = _summaries()
    parts = [
        summaries[stage](read_stage(stage)).select(F.lit(stage).alias("stage"), "n_rows", "total")
        for stage in STAGES
        if stage in stored
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def triangle_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the four stages on the link table and report one row per stage."""
    job_dir = new_work_dir(spark, "triangle-job")
    return run_triangle_stages(spark, read_arcs(spark, tables_dir), job_dir)


def edge_file_triangle_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the four stages straight from edge-list lines, with string vertex ids."""
    arcs = parse_edge_list(read_edge_lines(spark, tables_dir), STRING_IDS)
    job_dir = new_work_dir(spark, "edge-file-triangle-job")
    return run_triangle_stages(spark, arcs, job_dir)


TRIANGLE_DRIVER_SQL = """
WITH a AS (SELECT src, dst FROM arcs WHERE src IS NOT NULL AND dst IS NOT NULL),
edges AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM a WHERE src <> dst),
deg AS (SELECT id, count(*) AS degree FROM (SELECT u AS id FROM edges UNION ALL SELECT v FROM edges) GROUP BY id),
oriented AS (
  SELECT CASE WHEN du.degree <= dv.degree THEN e.u ELSE e.v END AS src,
         CASE WHEN du.degree <= dv.degree THEN e.v ELSE e.u END AS dst
  FROM edges e JOIN deg du ON du.id = e.u JOIN deg dv ON dv.id = e.v),
w AS (SELECT least(x.dst, y.dst) AS u, greatest(x.dst, y.dst) AS v
      FROM oriented x JOIN oriented y ON x.src = y.src AND x.dst < y.dst),
ve AS (SELECT u, v, count(*) AS n FROM w GROUP BY u, v),
tri AS (SELECT 1 FROM edges x JOIN edges y ON x.v = y.u JOIN edges z ON z.u = x.u AND z.v = y.v)
SELECT 'out_degree' AS stage, (SELECT count(DISTINCT src) FROM a) AS n_rows, (SELECT count(*) FROM a) AS total
UNION ALL SELECT 'undirected_edges', (SELECT count(*) FROM edges), (SELECT count(*) FROM edges)
UNION ALL SELECT 'virtual_edges', (SELECT count(*) FROM ve), CAST((SELECT coalesce(sum(n), 0) FROM ve) AS BIGINT)
UNION ALL SELECT 'triangle_count', 1, (SELECT count(*) FROM tri)
"""

EDGE_FILE_TRIANGLE_DRIVER_SQL = """
WITH toks AS (
  SELECT regexp_extract_all(value, '[^ \\t\\n\\x0B\\f\\r]+') AS t FROM edge_lines
), a AS (
  SELECT t[1] AS src, t[2] AS dst FROM toks WHERE len(t) = 2 AND NOT starts_with(t[1], '#')
),
edges AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM a WHERE src <> dst),
deg AS (SELECT id, count(*) AS degree FROM (SELECT u AS id FROM edges UNION ALL SELECT v FROM edges) GROUP BY id),
oriented AS (
  SELECT CASE WHEN du.degree < dv.degree OR (du.degree = dv.degree AND e.u < e.v) THEN e.u ELSE e.v END AS src,
         CASE WHEN du.degree < dv.degree OR (du.degree = dv.degree AND e.u < e.v) THEN e.v ELSE e.u END AS dst
  FROM edges e JOIN deg du ON du.id = e.u JOIN deg dv ON dv.id = e.v),
w AS (SELECT least(x.dst, y.dst) AS u, greatest(x.dst, y.dst) AS v
      FROM oriented x JOIN oriented y ON x.src = y.src AND x.dst < y.dst),
ve AS (SELECT u, v, count(*) AS n FROM w GROUP BY u, v),
tri AS (SELECT 1 FROM edges x JOIN edges y ON x.v = y.u JOIN edges z ON z.u = x.u AND z.v = y.v)
SELECT 'out_degree' AS stage, (SELECT count(DISTINCT src) FROM a) AS n_rows, (SELECT count(*) FROM a) AS total
UNION ALL SELECT 'undirected_edges', (SELECT count(*) FROM edges), (SELECT count(*) FROM edges)
UNION ALL SELECT 'virtual_edges', (SELECT count(*) FROM ve), CAST((SELECT coalesce(sum(n), 0) FROM ve) AS BIGINT)
UNION ALL SELECT 'triangle_count', 1, (SELECT count(*) FROM tri)
"""
