"""Jobs over the text-notes table ``text_lines`` (one row per physical line).

Sorting jobs also write their result as text into a new folder under the
checkpoint root, in order, as a file sort would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.operators import lines as ln
from trigon.session import new_work_dir
from trigon.sources.tables import read_landed_lines, read_text_lines


def sort_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of all files in one ascending byte order, duplicates kept, numbered from 1."""
    frozen = ln.sorted_lines(read_text_lines(spark, tables_dir))
    ln.write_sorted_text(frozen, new_work_dir(spark, "sorted-lines"))
    return ln.number_frozen(frozen).select("position", "value")


SORT_LINES_SQL = """
SELECT row_number() OVER (ORDER BY value) AS position, value FROM text_lines
"""


def sort_unique_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct lines in ascending byte order, numbered from 1."""
    frozen = ln.sorted_unique_lines(read_text_lines(spark, tables_dir))
    ln.write_sorted_text(frozen, new_work_dir(spark, "sorted-unique-lines"))
    return ln.number_frozen(frozen).select("position", "value")


SORT_UNIQUE_LINES_SQL = """
SELECT row_number() OVER (ORDER BY value) AS position, value FROM (SELECT DISTINCT value FROM text_lines)
"""


def sort_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's lines in ascending byte order, written as one sorted output per file."""
    frozen = ln.sorted_lines_per_file(read_text_lines(spark, tables_dir))
    ln.write_sorted_text(frozen, new_work_dir(spark, "sorted-files"), partition_by="file_name")
    return ln.number_frozen_within(frozen, "file_name").select("file_name", "position", "value")


SORT_TEXT_FILES_SQL = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY value) AS position, value
FROM text_lines
"""


def sort_files_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files in byte order of their names, with their line counts."""
    return ln.files_by_name(read_text_lines(spark, tables_dir))


SORT_FILES_BY_NAME_SQL = """
SELECT row_number() OVER (ORDER BY file_name) AS position, file_name, count(*) AS n_lines
FROM text_lines GROUP BY file_name
"""


def line_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each distinct line occurs across all files."""
    return ln.line_frequency(read_text_lines(spark, tables_dir))


LINE_FREQUENCY_SQL = "SELECT value, count(*) AS n FROM text_lines GROUP BY value"


def line_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, empty lines, words, characters and bytes of each file."""
    return ln.line_counts_per_file(read_text_lines(spark, tables_dir))


LINE_COUNTS_PER_FILE_SQL = """
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE value = '') AS n_empty,
  CAST(sum(len(regexp_extract_all(value, '[^ \\t\\n\\x0B\\f\\r]+'))) AS BIGINT) AS n_words,
  CAST(sum(length(value)) AS BIGINT) AS n_chars,
  CAST(sum(octet_length(encode(value)) + 1) AS BIGINT) AS n_bytes,
  CAST(max(length(value)) AS BIGINT) AS max_chars
FROM text_lines GROUP BY file_name
"""


def approx_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact line count and an estimate of distinct lines within a few percent.

    A HyperLogLog sketch with 2^14 registers has about 0.8% standard error;
    sketches merge map-side, so the estimate costs one pass and no shuffle of
    the lines themselves.
    """
    lines = read_text_lines(spark, tables_dir)
    return lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        # Hashed first, because a sketch leaves out empty strings.
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("value"), 14)).cast("double").alias("n_distinct_estimate"),
    )


def edge_list_file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A content hash per landed edge-list file, to find files that landed twice under different names."""
    return ln.file_checksums(read_landed_lines(spark, tables_dir))
