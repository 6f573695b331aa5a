"""Edge-list, staged-job and line jobs against plain-SQL statements, plus order and file checks."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_over
from tests.conftest import scale_dir
from trigon.operators import lines as ln
from trigon.plans import edge_list_jobs as ej
from trigon.plans import line_reports as lr
from trigon.plans import triangle_job as tj
from trigon.sources.text_files import numbered_lines, qualified, with_places

JOBS = [
    (ej.read_edge_list_string, ej.READ_EDGE_LIST_STRING_SQL),
    (ej.read_edge_list_long, ej.READ_EDGE_LIST_LONG_SQL),
    (ej.edge_list_ingest, ej.EDGE_LIST_INGEST_SQL),
    (ej.edge_file_quality_report, ej.EDGE_FILE_QUALITY_REPORT_SQL),
    (ej.export_edge_list_text, ej.EXPORT_EDGE_LIST_TEXT_SQL),
    (ej.edge_list_roundtrip, ej.EDGE_LIST_ROUNDTRIP_SQL),
    (tj.triangle_driver, tj.TRIANGLE_DRIVER_SQL),
    (tj.edge_file_triangle_driver, tj.EDGE_FILE_TRIANGLE_DRIVER_SQL),
    (lr.sort_lines, lr.SORT_LINES_SQL),
    (lr.sort_unique_lines, lr.SORT_UNIQUE_LINES_SQL),
    (lr.sort_text_files, lr.SORT_TEXT_FILES_SQL),
    (lr.sort_files_by_name, lr.SORT_FILES_BY_NAME_SQL),
    (lr.line_frequency, lr.LINE_FREQUENCY_SQL),
    (lr.line_counts_per_file, lr.LINE_COUNTS_PER_FILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql(spark, scale, fn, sql):
    tables = scale_dir(scale)
    assert_same(fn(spark, tables), duckdb_over(tables), sql)


def test_sort_order_and_part_files(spark, tmp_path):
    values = ["b", "a", "B", "", "10", "9", "a", "é", "中"]
    rows = [("f", i, v) for i, v in enumerate(values)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string").repartition(3)
    frozen = ln.sorted_lines(lines)
    out = str(tmp_path / "sorted")
    ln.write_sorted_text(frozen, out)
    want = ["", "10", "9", "B", "a", "a", "b", "é", "中"]
    got = [r.value for r in ln.number_frozen(frozen).orderBy("position").collect()]
    assert got == want
    text = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            text.extend(fh.read().split("\n")[:-1])
    assert text == want


def test_hot_line_is_split_across_sort_partitions(spark):
    # One value holds most rows; the tie-breaker lets the range sort spread it.
    rows = [("f", i, "same" if i % 4 else f"v{i:05d}") for i in range(4000)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    # Tiny inputs are otherwise coalesced into one partition by adaptive execution.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        frozen = ln.sorted_lines(lines)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    per_partition = frozen.where(F.col("value") == "same").groupBy("_pid").count().collect()
    assert len(per_partition) > 1
    positions = [r.position for r in ln.number_frozen(frozen).collect()]
    assert sorted(positions) == list(range(1, 4001))


def test_triangle_job_refuses_existing_stage(spark, tmp_path):
    arcs = spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "src bigint, dst bigint")
    job = str(tmp_path / "job")
    first = {r.stage: (r.n_rows, r.total) for r in tj.run_triangle_stages(spark, arcs, job).collect()}
    assert first["triangle_count"] == (1, 1)
    with pytest.raises(tj.StageExistsError):
        tj.run_triangle_stages(spark, arcs, job)


def test_triangle_job_resumes_after_stop_and_ignores_partial_stage(spark, tmp_path):
    arcs = spark.createDataFrame(
        [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (4, 4), (None, 1)], "src bigint, dst bigint"
    )
    job = str(tmp_path / "job")
    tj.run_triangle_stages(spark, arcs, job, until="undirected_edges")
    # An interrupted attempt: files but no commit marker. It must never be read.
    partial = tmp_path / "job" / "virtual_edges" / "attempt-interrupted"
    partial.mkdir(parents=True)
    (partial / "part-00000.parquet").write_bytes(b"not a parquet file")
    edges_attempt = tj.completed_attempt(spark, job, "undirected_edges")
    resumed = {r.stage: (r.n_rows, r.total) for r in tj.run_triangle_stages(spark, arcs, job, resume=True).collect()}
    assert tj.completed_attempt(spark, job, "undirected_edges") == edges_attempt
    fresh = {r.stage: (r.n_rows, r.total) for r in tj.run_triangle_stages(spark, arcs, str(tmp_path / "b")).collect()}
    assert resumed == fresh
    assert fresh["triangle_count"] == (1, 2)
    assert fresh["out_degree"] == (4, 6)


def test_lazy_stages_agree_for_every_order_and_mode(spark):
    from trigon.operators import graph as g

    table = spark.createDataFrame(
        [(1, 2, 0), (2, 1, 0), (1, 3, 0), (3, 1, 0), (2, 3, 0), (3, 2, 0), (2, 4, 0), (3, 4, 0)],
        "a bigint, b bigint, x int",
    )
    arcs = g.as_arcs(table, "a", "b")
    counts = {
        (mode, order): tj.triangle_stages(arcs, mode, order)["triangle_count"].first()[0]
        for mode in ("any", "mutual")
        for order in ("degree", "id", "none")
    }
    assert {k: v for k, v in counts.items() if k[0] == "any"} == {("any", o): 2 for o in ("degree", "id", "none")}
    assert {k: v for k, v in counts.items() if k[0] == "mutual"} == {("mutual", o): 1 for o in ("degree", "id", "none")}


def test_stages_written_as_tab_separated_text(spark, tmp_path):
    arcs = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 3)], "src bigint, dst bigint")
    out = str(tmp_path / "stages")
    tj.write_stages(tj.triangle_stages(arcs), out, fmt="tsv")
    back = spark.read.option("sep", "\t").option("header", "true").csv(f"{out}/out_degree")
    assert sorted((int(r.id), int(r.out_degree)) for r in back.collect()) == [(1, 1), (2, 1), (3, 2)]
    with pytest.raises(Exception):
        tj.write_stages(tj.triangle_stages(arcs), out, fmt="tsv")


def test_read_lines_keeps_relative_names_and_raw_lines(spark, tmp_path):
    from trigon.sources.text_files import read_lines

    root = tmp_path / "notes"
    (root / "a b" / "c+d").mkdir(parents=True)
    (root / "a b" / "c+d" / "x%1.txt").write_bytes("one\r\n\ntwo\n".encode())
    (root / "top.txt").write_bytes("é\n中 文".encode())  # no final line feed
    got = sorted((r.file_name, r.value) for r in read_lines(spark, str(root)).collect())
    assert got == sorted(
        [("a b/c+d/x%1.txt", "one\r"), ("a b/c+d/x%1.txt", ""), ("a b/c+d/x%1.txt", "two"), ("top.txt", "é"), ("top.txt", "中 文")]
    )


def test_lines_of_split_files_keep_their_numbers(spark, tmp_path):
    texts = {"a b+c.txt": [f"line {i} é" for i in range(400)], "sub/empty.txt": [], "sub/blanks.txt": ["", "x\r", "", ""], "one.txt": ["only"]}
    (tmp_path / "sub").mkdir()
    for name, lines in texts.items():
        # The last line of one file has no line feed.
        (tmp_path / name).write_bytes(("\n".join(lines) + ("\n" if lines and name != "one.txt" else "")).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        placed = with_places(spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(str(tmp_path)))
        assert placed.where("file_path like '%txt'").select("split_start").distinct().count() > 5
        got = numbered_lines(placed, qualified(spark, str(tmp_path))).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [(name, i + 1, line) for name, lines in texts.items() for i, line in enumerate(lines)]
    assert sorted(map(tuple, got)) == sorted(want)
