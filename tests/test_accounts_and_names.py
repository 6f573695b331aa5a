"""PageRank, mutual components, merged names, file checksums and ties, against small direct computations."""

import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_over
from trigon.operators import lines as ln
from trigon.operators.keyed import join_per_key
from trigon.plans.name_graph import merge_name_variants


@pytest.mark.parametrize("task_rows", [0, 3, 1000])
def test_joins_per_key_agree_on_both_sides_of_the_hot_bound(spark, task_rows):
    rows = spark.createDataFrame([(k, i) for k in range(6) for i in range(k)], "k bigint, i bigint")
    sizes = rows.groupBy("k").agg(F.count("*").alias("n"))
    joined = join_per_key(rows, sizes, "k", "n", sizes.agg(F.sum("n")).scalar(), task_rows)
    assert sorted(map(tuple, joined.collect())) == sorted((k, i, k) for k in range(6) for i in range(k))


def test_the_most_frequent_spelling_stands_for_a_name(spark, tmp_path):
    composed, apart = "Jos\u00e9", "jose\u0301"
    rows = [(composed, "Ann"), (composed, " ann\t"), (apart, "ANN"), ("jose", None), ("STRASSE", "stra\u00dfe"), ("", "  ")]
    arcs = spark.createDataFrame([(*r, None) for r in rows], "src string, dst string, seen_at timestamp")
    names = {r.name: r.merged_name for r in merge_name_variants(arcs, str(tmp_path / "out")).collect()}
    assert names == {
        composed: composed, apart: composed, "jose": "jose", "Ann": " ann\t", " ann\t": " ann\t", "ANN": " ann\t",
        "STRASSE": "STRASSE", "stra\u00dfe": "STRASSE", "": "", "  ": "",
    }
    links = spark.read.parquet(str(tmp_path / "out" / "links"))
    assert sorted((r.src, r.dst) for r in links.collect()) == sorted((names[a], names[b]) for a, b in rows if b is not None)


def test_files_with_equal_lines_share_a_checksum(spark):
    files = {"a": ["1 2", "", "x"], "b": ["1 2", "", "x"], "swapped": ["", "1 2", "x"], "longer": ["1 2", "", "x", ""], "cr": ["1 2\r", "", "x"]}
    rows = [(name, 3 * i + (name == "b"), v) for name, lines in files.items() for i, v in enumerate(lines)]
    got = {r.file_name: r for r in ln.file_checksums(spark.createDataFrame(rows, "file_name string, line_no bigint, value string")).collect()}
    assert {k: (r.n_lines, r.n_names) for k, r in got.items()} == {k: (len(v), 2 if k in "ab" else 1) for k, v in files.items()}
    assert got["a"].content_hash == got["b"].content_hash
    assert len({r.content_hash for r in got.values()}) == 4
