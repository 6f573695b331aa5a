"""Jobs over edge-list text: parse, ingest with quarantine, validate, export.

The ``edge_lines`` table holds one row per physical line of the incoming
files (``file_name``, ``line_no``, ``value``), so these jobs parse lines that
are already in a table; ``trigon.sources.edge_list.read_edge_list`` does the
same for text files in a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.operators import graph as g
from trigon.operators.edge_sets import impact_per_set
from trigon.session import new_work_dir
from trigon.sources.edge_list import (
    ARC,
    BLANK,
    COMMENT,
    LONG_IDS,
    MALFORMED,
    STRING_IDS,
    TEXT_ARC,
    classify_lines,
    parse_edge_list,
    quarantine_lines,
    read_edge_list,
    write_edge_list,
)
from trigon.sources.tables import read_arcs, read_edge_lines

TOKENS_SQL = "regexp_extract_all(value, '[^ \\t\\n\\x0B\\f\\r]+')"

# DuckDB statement of a token that is an optional sign and digits within 64 bits.
_LONG_SQL = "(regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS BIGINT) IS NOT NULL)"


def read_edge_list_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arcs with string ids from every two-token, non-comment line."""
    return parse_edge_list(read_edge_lines(spark, tables_dir), STRING_IDS)


READ_EDGE_LIST_STRING_SQL = f"""
WITH x AS (SELECT {TOKENS_SQL} AS t FROM edge_lines)
SELECT t[1] AS src, t[2] AS dst FROM x WHERE len(t) = 2 AND NOT starts_with(t[1], '#')
"""


def read_edge_list_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arcs with 64-bit ids from every two-token line whose tokens are both integers."""
    return parse_edge_list(read_edge_lines(spark, tables_dir), LONG_IDS)


READ_EDGE_LIST_LONG_SQL = f"""
WITH x AS (SELECT {TOKENS_SQL} AS t FROM edge_lines)
SELECT CAST(t[1] AS BIGINT) AS src, CAST(t[2] AS BIGINT) AS dst FROM x
WHERE len(t) = 2 AND {_LONG_SQL.format(t='t[1]')} AND {_LONG_SQL.format(t='t[2]')}
"""


def ingest_edge_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Store parsed arcs and quarantined lines under ``out_dir``; return the stored arcs.

    ``lines`` holds ``(file_name, line_no, value)``. Arcs keep their line's
    position and string ids; lines that are neither blank, comments nor arcs
    go to ``out_dir/quarantine`` with a reason. Blank and comment lines are
    skipped. Both outputs are new folders; existing ones are refused.
    """
    keep = ("file_name", "line_no")
    spark = lines.sparkSession
    parse_edge_list(lines, STRING_IDS, keep).write.mode("errorifexists").parquet(f"{out_dir}/arcs")
    quarantine_lines(lines, STRING_IDS, keep).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/arcs")


def edge_list_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the edge-list lines into a stored arc table, quarantining malformed lines."""
    lines = read_edge_lines(spark, tables_dir)
    return ingest_edge_lines(lines, new_work_dir(spark, "edge-list-ingest"))


EDGE_LIST_INGEST_SQL = f"""
WITH x AS (SELECT file_name, line_no, {TOKENS_SQL} AS t FROM edge_lines)
SELECT file_name, line_no, t[1] AS src, t[2] AS dst FROM x WHERE len(t) = 2 AND NOT starts_with(t[1], '#')
"""


def edge_file_quality(lines: DataFrame) -> DataFrame:
    """Per file: line counts by class and whether any line ends with a carriage return."""
    c = classify_lines(lines)
    cls = F.col("line_class")
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(cls == BLANK).alias("n_blank"),
        F.count_if(cls == COMMENT).alias("n_comment"),
        F.count_if(cls == ARC).alias("n_arc"),
        F.count_if(cls == TEXT_ARC).alias("n_text_arc"),
        F.count_if(cls == MALFORMED).alias("n_malformed"),
        F.bool_or(F.col("value").endswith("\r")).alias("has_crlf"),
    )


def edge_file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each edge-list file are arcs, comments, blank or malformed."""
    return edge_file_quality(read_edge_lines(spark, tables_dir))


EDGE_FILE_QUALITY_REPORT_SQL = f"""
WITH x AS (SELECT file_name, value, {TOKENS_SQL} AS t FROM edge_lines),
c AS (SELECT file_name, value, CASE
    WHEN len(t) = 0 THEN 'blank'
    WHEN starts_with(t[1], '#') THEN 'comment'
    WHEN len(t) = 2 AND {_LONG_SQL.format(t='t[1]')} AND {_LONG_SQL.format(t='t[2]')} THEN 'arc'
    WHEN len(t) = 2 THEN 'text_arc'
    ELSE 'malformed' END AS cls FROM x)
SELECT file_name, count(*) AS n_lines,
  count(*) FILTER (WHERE cls = 'blank') AS n_blank,
  count(*) FILTER (WHERE cls = 'comment') AS n_comment,
  count(*) FILTER (WHERE cls = 'arc') AS n_arc,
  count(*) FILTER (WHERE cls = 'text_arc') AS n_text_arc,
  count(*) FILTER (WHERE cls = 'malformed') AS n_malformed,
  bool_or(ends_with(value, chr(13))) AS has_crlf
FROM c GROUP BY file_name
"""


def edge_file_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many links of each incoming file the link table lacks, and how many triangles they would close."""
    lines = read_edge_lines(spark, tables_dir)
    links = parse_edge_list(lines, LONG_IDS, ("file_name",)).where("src != dst")
    sets = links.select("file_name", F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct()
    return impact_per_set(g.undirected_edges(read_arcs(spark, tables_dir)), sets, lines.select("file_name").distinct(), "file_name")


EDGE_FILE_IMPACT_SQL = f"""
WITH g AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM arcs WHERE src <> dst),
x AS (SELECT file_name, {TOKENS_SQL} AS t FROM edge_lines),
y AS (SELECT file_name, CAST(t[1] AS BIGINT) AS a, CAST(t[2] AS BIGINT) AS b FROM x
      WHERE len(t) = 2 AND {_LONG_SQL.format(t='t[1]')} AND {_LONG_SQL.format(t='t[2]')}),
f AS (SELECT DISTINCT file_name, least(a, b) AS u, greatest(a, b) AS v FROM y WHERE a <> b),
n AS (SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.u = f.u AND g.v = f.v)),
e AS (SELECT file_name, u, v, 1 AS is_new FROM n UNION ALL
      SELECT file_name, u, v, 0 FROM g, (SELECT DISTINCT file_name FROM edge_lines)),
t AS (SELECT p.file_name, count(*) AS k FROM e p JOIN e q ON p.file_name = q.file_name AND p.v = q.u
      JOIN e r ON r.file_name = p.file_name AND r.u = p.u AND r.v = q.v WHERE p.is_new + q.is_new + r.is_new > 0 GROUP BY 1)
SELECT file_name, (SELECT count(*) FROM f WHERE f.file_name = d.file_name) AS n_edges,
  (SELECT count(*) FROM n WHERE n.file_name = d.file_name) AS n_new_edges,
  coalesce((SELECT k FROM t WHERE t.file_name = d.file_name), 0) AS n_new_triangles
FROM (SELECT DISTINCT file_name FROM edge_lines) d
"""


def export_edge_list_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the undirected graph as tab-separated text, then read the lines back."""
    out = new_work_dir(spark, "edge-list-export")
    write_edge_list(g.undirected_edges(read_arcs(spark, tables_dir)), out)
    return spark.read.option("lineSep", "\n").text(out)


EXPORT_EDGE_LIST_TEXT_SQL = """
SELECT CAST(u AS VARCHAR) || chr(9) || CAST(v AS VARCHAR) AS value FROM (
  SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM arcs
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
"""


def edge_list_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the undirected graph as edge-list text and read it back with 64-bit ids."""
    out = new_work_dir(spark, "edge-list-roundtrip")
    write_edge_list(g.undirected_edges(read_arcs(spark, tables_dir)), out)
    return read_edge_list(spark, out, LONG_IDS)


EDGE_LIST_ROUNDTRIP_SQL = """
SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM arcs
WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
"""
