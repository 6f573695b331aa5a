"""Jobs over links between string-named vertices (``name_arcs``)."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trigon.operators import lines as ln
from trigon.session import new_work_dir, stored
from trigon.sources.tables import read_name_arcs


def build_id_dictionary(arcs: DataFrame, out_dir: str) -> DataFrame:
    """Give every name a dense id from 1, store the dictionary and the translated links.

    Names are numbered in byte order by a range sort with per-partition
    offsets, so no task sees all names. ``out_dir/dictionary`` holds
    ``(name, id)``; ``out_dir/links`` holds ``(src_id, dst_id, seen_at)`` for
    every link with both ends named. Returns the stored dictionary.
    """
    spark = arcs.sparkSession
    names = arcs.select(F.explode(F.array("src", "dst")).alias("name")).where(F.col("name").isNotNull()).distinct()
    dictionary = ln.number_frozen(ln.freeze_sorted(names, [F.col("name")]), "id")
    dictionary.select("name", "id").write.mode("errorifexists").parquet(f"{out_dir}/dictionary")
    stored = spark.read.parquet(f"{out_dir}/dictionary")
    links = arcs.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    src_ids = stored.select(F.col("name").alias("src"), F.col("id").alias("src_id"))
    dst_ids = stored.select(F.col("name").alias("dst"), F.col("id").alias("dst_id"))
    links.join(src_ids, "src").join(dst_ids, "dst").select("src_id", "dst_id", "seen_at").write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/links")
    return stored


def vertex_id_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense integer ids for the string-named vertices, with the links stored translated."""
    return build_id_dictionary(read_name_arcs(spark, tables_dir), new_work_dir(spark, "vertex-ids"))


VERTEX_ID_DICTIONARY_SQL = """
SELECT name, row_number() OVER (ORDER BY name) AS id FROM (
  SELECT src AS name FROM name_arcs WHERE src IS NOT NULL UNION SELECT dst FROM name_arcs WHERE dst IS NOT NULL)
"""


@F.pandas_udf(T.StringType())
def caseless(names: pd.Series) -> pd.Series:
    """Equal for names that are a canonical caseless match in Unicode (definition D145)."""
    return names.map(lambda s: unicodedata.normalize("NFD", unicodedata.normalize("NFD", s).casefold()))


def merge_name_variants(arcs: DataFrame, out_dir: str) -> DataFrame:
    """Let the most frequent spelling stand for all variants of a name; store the links under it.

    Variants differ only in case, outer white space, or in whether accents are
    characters of their own. Ties go to the first name in byte order.
    ``out_dir/names`` holds ``(name, merged_name)`` and is returned;
    ``out_dir/links`` holds ``(src, dst, seen_at)`` for every link with both
    ends named.
    """
    spark = arcs.sparkSession
    counts = arcs.select(F.explode(F.array("src", "dst")).alias("name")).where("name IS NOT NULL").groupBy("name").count()
    keyed = counts.withColumn("key", caseless(F.regexp_replace("name", r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\z", "")))
    variants = stored(keyed, "name_variants")
    chosen = variants.groupBy("key").agg(F.min_by("name", F.struct(-F.col("count"), "name")).alias("merged_name"))
    variants.join(chosen, "key").select("name", "merged_name").write.mode("errorifexists").parquet(f"{out_dir}/names")
    names = spark.read.schema("name string, merged_name string").parquet(f"{out_dir}/names")
    src, dst = (names.select(F.col("name").alias(end), F.col("merged_name").alias(f"merged_{end}")) for end in ("src", "dst"))
    links = arcs.where("src IS NOT NULL AND dst IS NOT NULL").join(src, "src").join(dst, "dst")
    links.select(F.col("merged_src").alias("src"), F.col("merged_dst").alias("dst"), "seen_at").write.mode("errorifexists").parquet(f"{out_dir}/links")
    return names


def name_variant_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vertex name with the spelling that stands for it; the links are stored under the merged names."""
    return merge_name_variants(read_name_arcs(spark, tables_dir), new_work_dir(spark, "merged-names"))
