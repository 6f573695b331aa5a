"""What the corpus operators share: reading tables, and the definition of a word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.sources.tables import table_path

#: Words are runs of anything but these: space, tab, line feed, vertical tab, form feed, carriage return.
#: ``bytes.split()`` splits at the same characters.
BLANK = r"[\x20\x09-\x0D]"

#: Characters of text that a task works on at a time.
BATCH_CHARS = 300_000


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def n_words(text: Column) -> Column:
    """Number of words of ``text``; 0 for null and for blank texts."""
    pieces = F.size(F.split(text, f"{BLANK}+"))
    at_ends = F.regexp_like(text, F.lit(f"^{BLANK}")).cast("int") + F.regexp_like(text, F.lit(rf"{BLANK}\z")).cast("int")
    return F.when(F.coalesce(text, F.lit("")) == "", 0).otherwise(pieces - at_ends).cast("long")


def by_columns_of(docs: DataFrame, text: str = "text") -> list[Column]:
    """The columns of ``docs``, to select beside a new ``text``: ``n_chars`` follows it."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return [new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns]


def in_batches(texts: Iterable[str | None], most: int = BATCH_CHARS) -> Iterator[list[str | None]]:
    """The texts in lists of at most ``most`` characters, a longer text alone."""
    batch: list[str | None] = []
    size = 0
    for text in texts:
        if batch and size + len(text or "") > most:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text or "")
    if batch:
        yield batch
