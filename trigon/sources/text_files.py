"""Folders of plain text files read as lines, and line datasets appended to.

A *line dataset* is a folder of text files; reading it yields one row per
line. Appending adds new part files and never rewrites existing ones, so a
dataset can grow in many separate writes, from many jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trigon.session import stored


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file-system scheme, as Spark reports file locations."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def _relative(file_path: Column, root: str) -> Column:
    """The location of a file below ``root``, without URL escapes."""
    return F.substring(F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B"))), len(root) + 2, 1 << 30)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(value, file_name)`` for every line of every file under ``path``.

    Lines end at a line feed only; a carriage return before it stays in the
    value. ``file_name`` is the file's path relative to ``path``. Empty and
    repeated lines are kept.
    """
    root = qualified(spark, path)
    return (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select("value", _relative(F.col("_metadata.file_path"), root).alias("file_name"))
    )


def with_places(lines: DataFrame) -> DataFrame:
    """Add to lines that Spark has just read from text files what :func:`numbered_lines` needs.

    A file may be read in several splits. ``file_path`` and ``split_start`` name the
    split of a line, and are known only where the files are read.
    """
    return lines.select("value", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("split_start"))


def numbered_lines(placed: DataFrame, root: str) -> DataFrame:
    """``(file_name, line_no, value)`` of the rows of :func:`with_places`, numbered from 1 in each file.

    Each split is read by one task, which numbers its rows in order. The lines
    of a file's earlier splits are then added, so no task needs a whole file.
    ``placed`` has to come straight from the scan: a filter or shuffle before
    would change the numbers. ``file_name`` is relative to ``root``.
    """
    rows = stored(placed.withColumn("row", F.monotonically_increasing_id()), "placed_lines")
    splits = rows.groupBy("file_path", "split_start").agg(F.min("row").alias("first_row"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "split_start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_row") + 1).alias("shift"))
    return rows.join(offsets, ["file_path", "split_start"]).select(
        _relative(F.col("file_path"), root).alias("file_name"), (F.col("row") + F.col("shift")).alias("line_no"), "value"
    )


def read_dataset_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(value)`` for every line of the line dataset at ``path``."""
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)


def append_lines(lines: DataFrame, path: str, column: str = "value") -> None:
    """Append ``column`` of ``lines`` to the line dataset at ``path`` as new files.

    A null is written as an empty line, and a value holding line feeds
    becomes several lines, as in any text file.
    """
    lines.select(F.coalesce(F.col(column), F.lit("")).alias("value")).write.mode("append").option(
        "lineSep", "\n"
    ).text(path)


def append_line(spark: SparkSession, path: str, line: str) -> None:
    """Append one literal line to the line dataset at ``path``."""
    append_lines(spark.createDataFrame([(line,)], "value string"), path)
