"""Edge-list text: lines of two whitespace-separated vertex ids.

Parsing classifies every line once:

* ``blank``: only whitespace;
* ``comment``: first non-whitespace character is ``#``;
* ``arc``: exactly two tokens, both signed 64-bit integers;
* ``text_arc``: exactly two tokens, not both such integers;
* ``malformed``: any other token count.

With string ids both ``arc`` and ``text_arc`` lines become arcs, byte for
byte (``007`` and ``7`` differ). With long ids only ``arc`` lines do, and
``007`` is ``7``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.functions.text import parse_long, tokens

STRING_IDS = "string"
LONG_IDS = "long"

BLANK, COMMENT, ARC, TEXT_ARC, MALFORMED = "blank", "comment", "arc", "text_arc", "malformed"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``tokens``, ``line_class``, ``src_long`` and ``dst_long`` to a ``value`` column."""
    tok = tokens("value")
    with_tokens = lines.withColumn("tokens", tok)
    n = F.size("tokens")
    first, second = F.col("tokens")[0], F.col("tokens")[1]
    src_long, dst_long = parse_long(first), parse_long(second)
    line_class = (
        F.when(n == 0, F.lit(BLANK))
        .when(first.startswith("#"), F.lit(COMMENT))
        .when((n == 2) & src_long.isNotNull() & dst_long.isNotNull(), F.lit(ARC))
        .when(n == 2, F.lit(TEXT_ARC))
        .otherwise(F.lit(MALFORMED))
    )
    return with_tokens.select(
        "*",
        line_class.alias("line_class"),
        F.when(n == 2, src_long).alias("src_long"),
        F.when(n == 2, dst_long).alias("dst_long"),
    )


def parse_edge_list(lines: DataFrame, id_type: str = STRING_IDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, src, dst)`` from the lines of a ``value`` column.

    Blank lines, comments and lines that are not two tokens are dropped; with
    ``id_type="long"`` so are lines whose tokens are not 64-bit integers.
    Repeated lines give repeated arcs and self loops are kept.
    """
    c = classify_lines(lines)
    if id_type == STRING_IDS:
        return c.where(F.col("line_class").isin(ARC, TEXT_ARC)).select(
            *keep, F.col("tokens")[0].alias("src"), F.col("tokens")[1].alias("dst")
        )
    if id_type == LONG_IDS:
        return c.where(F.col("line_class") == ARC).select(
            *keep, F.col("src_long").alias("src"), F.col("dst_long").alias("dst")
        )
    raise ValueError(f"id_type must be '{STRING_IDS}' or '{LONG_IDS}', not {id_type!r}")


def quarantine_lines(lines: DataFrame, id_type: str = STRING_IDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, value, reason)`` for the non-blank, non-comment lines that are not arcs."""
    c = classify_lines(lines)
    rejected = [MALFORMED] if id_type == STRING_IDS else [MALFORMED, TEXT_ARC]
    reason = F.when(F.col("line_class") == MALFORMED, F.concat(F.lit("token_count_"), F.size("tokens").cast("string"))).otherwise(
        F.lit("not_a_64_bit_id")
    )
    return c.where(F.col("line_class").isin(*rejected)).select(*keep, "value", reason.alias("reason"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(value)`` for every line of the text files under ``path``.

    Lines end only at a line feed, so a carriage return stays part of its
    line and is treated as whitespace by the parser.
    """
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)


def read_edge_list(spark: SparkSession, path: str, id_type: str = STRING_IDS) -> DataFrame:
    """Arcs ``(src, dst)`` from the edge-list text files under ``path``."""
    return parse_edge_list(read_text_lines(spark, path), id_type)


def format_edge_list(pairs: DataFrame, first: str, second: str, sep: str = "\t") -> DataFrame:
    """``(value)``: one text line per row, ``first``, ``sep``, ``second``."""
    return pairs.select(
        F.concat(F.col(first).cast("string"), F.lit(sep), F.col(second).cast("string")).alias("value")
    )


def write_edge_list(pairs: DataFrame, path: str, first: str = "u", second: str = "v", sep: str = "\t") -> None:
    """Write the pairs as edge-list text into a new folder; an existing folder is refused."""
    format_edge_list(pairs, first, second, sep).write.mode("errorifexists").text(path)
