"""Readers for the raw tables, each with a fixed schema.

Schemas are declared, never inferred: a file whose columns drift fails at
read time instead of silently changing a job's types. Readers return lazy
DataFrames, so Catalyst still prunes columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARCS_SCHEMA = T.StructType(
    [
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("seen_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

NAME_ARCS_SCHEMA = T.StructType(
    [
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("seen_at", T.TimestampType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

APPEND_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("target_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TARGETS_SCHEMA = T.StructType(
    [
        T.StructField("target_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("active", T.BooleanType()),
    ]
)

TARGET_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("target_id", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

SCHEMAS = {
    "arcs": ARCS_SCHEMA,
    "name_arcs": NAME_ARCS_SCHEMA,
    "edge_lines": LINES_SCHEMA,
    "text_lines": LINES_SCHEMA,
    "append_requests": APPEND_REQUESTS_SCHEMA,
    "targets": TARGETS_SCHEMA,
    "landed_lines": LINES_SCHEMA,
    "target_lines": TARGET_LINES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_arcs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "arcs")


def read_name_arcs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "name_arcs")


def read_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "edge_lines")


def read_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def read_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines")


def read_append_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "append_requests")


def read_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "targets")


def read_target_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "target_lines")
