"""Line datasets: total sorts with positions, per-file sorts, counts and appends.

Lines compare as UTF-8 bytes (Spark's binary string order): case-sensitive,
no locale, no trimming, so ``""`` < ``"10"`` < ``"9"`` < ``"B"`` < ``"a"``.

Positions after a total sort are computed without moving rows to one task.
``orderBy`` range-partitions and sorts the data; each row then knows its
partition and its index inside it. The rows per partition, one small row per
partition, give each partition's starting offset. A tie-breaking hash of the
row's origin lets the range partitioner split a very frequent line across
partitions instead of sending every copy to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trigon.functions.text import word_count
from trigon.session import checkpoint_root

_PID, _MID, _TIE = "_pid", "_mid", "_tie"


def freeze_sorted(df: DataFrame, order: list[Column]) -> DataFrame:
    """Sort, tag each row with its partition and running id, and checkpoint.

    The reliable checkpoint (in the shared ``spark.checkpoint.dir``) freezes
    both the order and the tags, so later writes and counts all see the same
    partitions even if an executor is lost and work is redone. Partition
    ``i`` of the result holds the ``i``-th range of the order, sorted.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias(_PID),
        F.monotonically_increasing_id().alias(_MID),
    )
    return tagged.checkpoint(eager=True)


def _index_in_partition() -> Column:
    return F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)


def number_frozen(frozen: DataFrame, position: str = "position") -> DataFrame:
    """Add ``position`` from 1 in the order of a frame from :func:`freeze_sorted`."""
    per_partition = frozen.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_partition.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition of the sort: a size fixed by the partition count.
    numbered = frozen.join(F.broadcast(offsets), _PID)
    return numbered.withColumn(position, F.col("_off") + _index_in_partition() + 1).drop(_PID, _MID, "_off")


def number_frozen_within(frozen: DataFrame, group: str, position: str = "position") -> DataFrame:
    """Add ``position`` from 1 within each ``group`` of a frame sorted by group first.

    A large group spans several sort partitions, so its rows are numbered by
    several tasks: each (partition, group) run learns how many rows of its
    group lie in earlier partitions.
    """
    runs = frozen.groupBy(_PID, group).agg(F.count(F.lit(1)).alias("_n"), F.min(_MID).alias("_first"))
    before = Window.partitionBy(group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(_PID, group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = frozen.join(runs, [_PID, group])
    return numbered.withColumn(position, F.col("_off") + (F.col(_MID) - F.col("_first")) + 1).drop(
        _PID, _MID, "_off", "_first"
    )


def tie_breaker(*cols: str) -> Column:
    """A stable hash of a row's origin, used to split runs of equal values."""
    return F.xxhash64(*cols)


def sorted_lines(lines: DataFrame, origin: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Every line frozen in ascending byte order, duplicates kept."""
    ordered = lines.select("value", tie_breaker(*origin).alias(_TIE))
    return freeze_sorted(ordered, [F.col("value"), F.col(_TIE)]).drop(_TIE)


def sorted_unique_lines(lines: DataFrame) -> DataFrame:
    """Each distinct line once, frozen in ascending byte order."""
    return freeze_sorted(lines.select("value").distinct(), [F.col("value")])


def sorted_lines_per_file(lines: DataFrame, origin: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Lines frozen in order of file name, then value in byte order."""
    ordered = lines.select("file_name", "value", tie_breaker(*origin).alias(_TIE))
    return freeze_sorted(ordered, [F.col("file_name"), F.col("value"), F.col(_TIE)]).drop(_TIE)


def line_frequency(lines: DataFrame) -> DataFrame:
    """``(value, n)``: how often each distinct line occurs."""
    return lines.groupBy("value").agg(F.count(F.lit(1)).alias("n"))


def line_counts_per_file(lines: DataFrame) -> DataFrame:
    """Per file: lines, empty lines, words, code points, UTF-8 bytes with line feeds, longest line."""
    v = F.col("value")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(v == "").alias("n_empty"),
        F.sum(word_count(v)).cast("bigint").alias("n_words"),
        F.sum(F.char_length(v)).cast("bigint").alias("n_chars"),
        F.sum(F.octet_length(v) + 1).cast("bigint").alias("n_bytes"),
        F.max(F.char_length(v)).cast("bigint").alias("max_chars"),
    )


def files_by_name(lines: DataFrame) -> DataFrame:
    """``(position, file_name, n_lines)``: files in byte order of their names."""
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    return number_frozen(freeze_sorted(counts, [F.col("file_name")])).select("position", "file_name", "n_lines")


def write_sorted_text(frozen: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``value`` as text, in order, into a new folder.

    ``frozen`` comes from :func:`freeze_sorted`, whose partitions are already
    in order, so part files concatenated by name give the sorted lines. With
    ``partition_by`` each group gets its own sub-folder; the frame is sorted
    by that column first, so the writer needs no further sort.
    """
    if partition_by is None:
        frozen.select("value").write.mode("errorifexists").text(path)
    else:
        rows = frozen.select(partition_by, "value").sortWithinPartitions(partition_by, "value")
        rows.write.mode("errorifexists").partitionBy(partition_by).text(path)


def file_checksums(lines: DataFrame) -> DataFrame:
    """``(file_name, n_lines, content_hash, n_names)``: files with equal lines in the same order share a hash.

    Every line is hashed with its position in the file, and the hashes are
    added up, so lines of one file are hashed in many tasks. ``n_names`` counts
    the files with the same content.
    """
    placed = number_frozen_within(freeze_sorted(lines, [F.col(c) for c in ("file_name", "line_no", "value")]), "file_name")
    at = placed.withColumn("digest", F.sha2(F.concat_ws(":", "position", "value"), 256))
    # Four numbers of 60 bits; their sums can't overflow a decimal.
    parts = [F.conv(F.substring("digest", 1 + 15 * i, 15), 16, 10).cast("decimal(20,0)") for i in range(4)]
    files = at.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"), *[F.sum(p).alias(f"sum_{i}") for i, p in enumerate(parts)])
    hashed = files.select("file_name", "n_lines", F.sha2(F.concat_ws(":", "n_lines", *[f"sum_{i}" for i in range(4)]), 256).alias("content_hash"))
    same = hashed.groupBy("content_hash").agg(F.count(F.lit(1)).alias("n_names"))
    return hashed.join(same, "content_hash").select("file_name", "n_lines", "content_hash", "n_names")
