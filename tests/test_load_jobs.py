"""Clean write, edge-table merges and exactly-once line appends on small hand-built inputs."""

import datetime as dt

from pyspark.sql import functions as F

from trigon.operators import edge_table as et
from trigon.operators import remote_append as ra
from trigon.plans.load_jobs import clean_arcs
from trigon.sources.tables import APPEND_REQUESTS_SCHEMA, ARCS_SCHEMA, TARGETS_SCHEMA

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def ts(hours):
    return T0 + dt.timedelta(hours=hours)


def naive(value):
    """Collected timestamps come back as naive UTC wall-clock times."""
    return value.replace(tzinfo=None)


def arcs_frame(spark, rows):
    return spark.createDataFrame(rows, ARCS_SCHEMA)


ARC_ROWS = [
    (1, 2, ts(1), ts(2), 1),
    (1, 2, ts(1), ts(2), 1),  # the same row loaded twice
    (2, 1, ts(3), ts(4), 2),
    (2, 3, None, ts(4), 2),
    (3, 3, ts(5), ts(6), 3),
    (None, 3, ts(5), ts(6), 3),
    (None, None, None, ts(6), 3),
    (3, 1, ts(7), ts(8), 3),
]


def test_clean_arcs_quarantines_and_dedupes(spark, tmp_path):
    out = str(tmp_path / "clean")
    clean = clean_arcs(arcs_frame(spark, ARC_ROWS), out)
    assert clean.count() == 4
    reasons = {r.reason: r["count"] for r in spark.read.parquet(f"{out}/quarantine").groupBy("reason").count().collect()}
    assert reasons == {"self_loop": 1, "null_endpoint": 2}


def _table(spark, path):
    return {(r.u, r.v): tuple(r)[2:] for r in et.read_edge_table(spark, path).collect()}


def test_edge_table_merge_is_idempotent_and_split_free(spark, tmp_path):
    arcs = arcs_frame(spark, ARC_ROWS)
    whole = str(tmp_path / "whole")
    assert et.merge_batches(spark, arcs, whole) == 4
    assert et.merge_batches(spark, arcs, whole) == 0
    split = str(tmp_path / "split")
    for b in (3, 1, 2):
        et.merge_batches(spark, arcs.where(F.col("batch_id") == b), split)
    et.merge_batches(spark, arcs.where(F.col("batch_id") == 1), split)
    assert _table(spark, whole) == _table(spark, split)
    t = _table(spark, whole)
    assert t[(1, 2)] == (naive(ts(1)), naive(ts(3)), 2, True, True)
    assert t[(2, 3)] == (None, None, 1, True, False)
    assert t[(1, 3)] == (naive(ts(7)), naive(ts(7)), 1, False, True)


def test_a_batch_merged_in_parts_keeps_all_its_rows(spark, tmp_path):
    arcs = arcs_frame(spark, ARC_ROWS)
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    et.merge_batches(spark, arcs, whole)
    assert et.merge_batches(spark, arcs.where("batch_id = 2 AND src = 2 AND dst = 1"), parts) == 1
    assert et.merge_batches(spark, arcs.where("batch_id = 2"), parts) == 1
    assert et.merge_batches(spark, arcs.where("src IS NULL"), parts) == 0
    assert et.merge_batches(spark, arcs, parts) == 2
    assert _table(spark, whole) == _table(spark, parts)


def _requests(spark):
    rows = [
        (1, 10, "a", "x", 1, ts(0), ts(0.1)),
        (1, 10, "a", "x", 2, ts(1), ts(1.1)),  # a retry
        (1, 10, "a", "x", 2, ts(1), ts(1.1)),  # delivered twice
        (2, 10, "a", "two\nlines", 1, ts(2), ts(2.1)),
        (3, 11, "b", None, 1, ts(3), ts(3.1)),
        (4, 12, "b", "inactive", 1, ts(4), ts(4.1)),
        (5, 99, "c", "unknown", 1, ts(5), ts(5.1)),
        (6, 11, "c", "", 1, ts(6), ts(6.1)),
    ]
    return spark.createDataFrame(rows, APPEND_REQUESTS_SCHEMA)


def _targets(spark):
    rows = [(10, "dn-1", "/a", "ops", ts(-100), True), (11, "DN-2", "/b", None, ts(-100), True),
            (12, "dn-3", "/c", "ops", ts(-100), False)]
    return spark.createDataFrame(rows, TARGETS_SCHEMA)


def _lines_per_target(spark, root):
    got = {}
    for r in ra.target_lines(spark, root).collect():
        got.setdefault(r.target_id, []).append(r.value)
    return {k: sorted(v) for k, v in got.items()}


def test_remote_append_exactly_once_across_reruns(spark, tmp_path):
    root = str(tmp_path / "append")
    ra.start_datasets(spark.createDataFrame([(1, 10, "earlier"), (2, 12, "")], "line_id bigint, target_id bigint, value string"), root)
    requests, targets = _requests(spark), _targets(spark)
    first = ra.append_requests(spark, requests.where(F.col("request_id") <= 2), targets, root)
    assert {r.request_id for r in first.collect()} == {1, 2}
    accepted = ra.append_requests(spark, requests, targets, root)
    again = ra.append_requests(spark, requests, targets, root)
    assert sorted(tuple(r) for r in accepted.collect()) == sorted(tuple(r) for r in again.collect())
    assert {r.request_id for r in accepted.collect()} == {1, 2, 3, 6}
    assert _lines_per_target(spark, root) == {10: ["earlier", "lines", "two", "x"], 11: ["", ""], 12: [""]}
    rejected = {r.request_id: r.reason for r in ra.stored_rejections(spark, root).collect()}
    assert rejected == {4: "inactive_target", 5: "unknown_target"}


def test_rows_received_together_are_ordered_by_target_origin_and_value(spark):
    rows = [(1, 11, "a", "x", 1, ts(0), ts(1)), (1, 10, "b", "x", 3, ts(0), ts(1)), (1, 10, "b", None, 2, ts(0), ts(1)), (1, 9, "a", "x", 1, ts(0), ts(2))]
    chosen = ra.one_row_per_request(spark.createDataFrame(rows, APPEND_REQUESTS_SCHEMA)).collect()
    assert [tuple(r) for r in chosen] == [(1, 10, None)]


def test_remote_append_ignores_uncommitted_lines(spark, tmp_path):
    root = str(tmp_path / "append")
    requests, targets = _requests(spark), _targets(spark)
    # A run stopped after its ledger but before its lines were committed.
    spark.createDataFrame([(1, 10, "x")], ra.LEDGER_SCHEMA).write.parquet(f"{root}/ledger/run-stopped")
    stray = tmp_path / "append" / "lines" / "run-stopped" / "target_id=10"
    stray.mkdir(parents=True)
    (stray / "part-00000.txt").write_text("x\n")
    ra.append_requests(spark, requests, targets, root)
    assert _lines_per_target(spark, root)[10] == ["lines", "two", "x"]


def test_delivery_report_counts(spark):
    report = {r.target_id: tuple(r)[1:] for r in ra.append_delivery_report(_requests(spark), _targets(spark)).collect()}
    assert report[10] == (True, 4, 2, 2, 1, 360)
    assert report[99] == (False, 1, 1, 0, 0, 360)
