"""From raw documents to token ids: quality rules, line and document dedup, source mix, encoding.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is written as Parquet and read again as the next stage's ``docs``. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.llm.corpus import read_corpus_table
from trigon.llm.line_dedup import documents_without_repeated_lines
from trigon.llm.repeat_rules import acceptable_documents
from trigon.llm.sentence_pieces import default_model, encoded_documents
from trigon.llm.simhash_pivots import without_near_duplicates
from trigon.llm.source_mix import mixed_documents
from trigon.session import stored


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are too short or repeat themselves too much go."""
    return acceptable_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines that repeat an earlier line of the corpus go."""
    return documents_without_repeated_lines(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return without_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents are repeated or left out until the sources have their target weights."""
    return mixed_documents(docs)


def sentence_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of each document of the mix."""
    encoded = encoded_documents(docs, default_model())
    return encoded.select("row.doc_id", "row.source", F.col("pieces.ids").alias("piece_ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("source_mix", source_mix),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``tables_dir``."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
