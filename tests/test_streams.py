"""Streaming jobs on small files that land in waves and restarts between them; batch-keyed outputs."""

import datetime as dt

from pyspark.sql import functions as F

from trigon.operators.edge_table import read_edge_table
from trigon.sources.tables import ARCS_SCHEMA
from trigon.streaming import common
from trigon.streaming import link_streams as ls
from trigon.streaming import window_streams as ws

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


# Three loads; the second repeats a row of the first exactly and closes two triangles.
WAVES = [
    [(1, 2, at(0), at(1), 1), (2, 3, at(0), at(1), 1), (3, 3, at(0), at(1), 1), (None, 3, at(0), at(1), 1)],
    [(2, 3, at(0), at(1), 1), (3, 1, at(2), at(3), 2), (3, 4, at(2), at(3), 2), (4, 2, at(2), at(3), 2)],
    [(1, 4, None, at(80), 3), (4, 5, at(70), at(200), 3), (5, 1, at(100), at(101), 3)],
]


def land(spark, folder, i):
    spark.createDataFrame(WAVES[i], ARCS_SCHEMA).coalesce(1).write.parquet(f"{folder}/wave-{i}")


def stream_of(spark, folder):
    return spark.readStream.schema(ARCS_SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).parquet(folder)


def test_out_degree_stream_across_restarts(spark, tmp_path):
    src, store, ckpt = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    land(spark, src, 0)
    ls.run_out_degree_stream(stream_of(spark, src), store, ckpt)
    land(spark, src, 1)
    ls.run_out_degree_stream(stream_of(spark, src), store, ckpt)
    land(spark, src, 2)
    ls.run_out_degree_stream(stream_of(spark, src), store, ckpt)
    got = {r.id: r.out_degree for r in ls.read_out_degrees(spark, store).collect()}
    assert got == {1: 2, 2: 2, 3: 3, 4: 2, 5: 1}


def test_triangle_count_stream_counts_each_triangle_once(spark, tmp_path):
    src, store, ckpt = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    for i in range(3):
        land(spark, src, i)
        ls.run_triangle_count_stream(stream_of(spark, src), store, ckpt)
    row = ls.read_triangle_count(spark, store).first()
    # Edges 12 23 13 34 24 14 45 15: triangles 123 234 124 134 145.
    assert (row.n_triangles, row.n_edges) == (5, 8)
    counts = [r.n_triangles for r in spark.read.parquet(f"{store}/counts/*").orderBy("batch_id").collect()]
    assert counts == sorted(counts)


def test_edge_merge_stream_counts_repeated_rows_once(spark, tmp_path):
    src, store, ckpt = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    for i in range(3):
        land(spark, src, i)
        ls.run_edge_merge_stream(stream_of(spark, src), store, ckpt)
    table = {(r.u, r.v): (r.n_obs, r.has_uv, r.has_vu) for r in read_edge_table(spark, store).collect()}
    assert table[(2, 3)] == (1, True, False)
    assert table[(2, 4)] == (1, False, True)
    assert len(table) == 8


def test_hourly_stream_drops_late_rows_and_emits_final_windows(spark, tmp_path):
    src, store, ckpt = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    for i in range(3):
        land(spark, src, i)
        ws.run_hourly_counts(stream_of(spark, src), store, ckpt)
    windows = {
        r.window_start.hour + 24 * (r.window_start.day - 1): (r.n_rows, r.n_pairs)
        for r in ws.read_hourly_counts(spark, store).collect()
    }
    # Hour 0 holds 5 counted rows (one repeated) and 3 distinct non-null pairs, the loop included.
    # Hour 70's only row was loaded 130 hours later: late.
    assert windows[0] == (5, 3)
    assert 70 not in windows
    late = spark.read.parquet(f"{store}/late/*").where(F.col("src") == 4).count()
    assert late == 1


def test_rows_days_out_of_load_order_still_count(spark, tmp_path):
    waves = [
        [(1, 2, at(0), at(1), 1), (2, 3, at(200), at(201), 5)],
        [(7, 8, None, at(300), 6)],
        # Loaded in time for their windows, but streamed after these were final.
        [(1, 2, at(0), at(1), 1), (1, 3, at(0.5), at(40), 2), (5, 6, at(99), at(100), 3)],
    ]
    src, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    table, hours = str(tmp_path / "table"), str(tmp_path / "hours")
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, ARCS_SCHEMA).coalesce(1).write.parquet(f"{src}/wave-{i}")
        ls.run_edge_merge_stream(stream_of(spark, src), table, f"{ckpt}/table")
        ws.run_hourly_counts(stream_of(spark, src), hours, f"{ckpt}/hours")
    edges = {(r.u, r.v): r.n_obs for r in read_edge_table(spark, table).collect()}
    assert edges == {(1, 2): 1, (2, 3): 1, (7, 8): 1, (1, 3): 1, (5, 6): 1}
    start = T0.replace(tzinfo=None)
    windows = {(r.window_start - start).total_seconds() / 3600: (r.n_rows, r.n_pairs) for r in ws.read_hourly_counts(spark, hours).collect()}
    assert windows == {0: (3, 2), 99: (1, 1), 200: (1, 1)}


def test_batch_outputs_are_written_once_and_partial_ones_ignored(spark, tmp_path):
    folder = str(tmp_path / "out")
    first = spark.createDataFrame([(1, 1)], "id bigint, out_degree bigint")
    again = spark.createDataFrame([(1, 99)], "id bigint, out_degree bigint")
    kept = common.write_batch_once(first, folder, 3)
    # A replay of batch 3 finds its committed output and writes nothing.
    assert common.write_batch_once(again, folder, 3) == kept
    # An attempt that never committed, as a crash mid-write leaves it.
    stray = tmp_path / "out" / "b000000000004-deadbeef"
    stray.mkdir()
    (stray / "part-00000.parquet").write_bytes(b"truncated")
    rows = common.read_batches(spark, folder, ls.OUT_DEGREE_UPDATES).collect()
    assert [tuple(r) for r in rows] == [(1, 1)]
    assert sorted(common.committed_batches(spark, folder)) == [3]


def test_append_stream_appends_each_accepted_request_once(spark, tmp_path):
    from trigon.sources.tables import APPEND_REQUESTS_SCHEMA, TARGETS_SCHEMA
    from trigon.streaming import record_streams as rs

    waves = [
        [(1, 10, "a", "x", 1, at(0), at(0.1)), (2, 11, "a", None, 1, at(0), at(0.2)), (3, 99, "b", "u", 1, at(0), at(0.3))],
        # A retry of 1 and a repeated delivery of 2 arrive in a later wave.
        [(1, 10, "a", "x", 2, at(1), at(1.1)), (2, 11, "a", None, 1, at(0), at(0.2)), (4, 12, "c", "i\nj", 1, at(2), at(2.1))],
        [(5, 10, "c", "two\nlines", 1, at(3), at(3.1))],
    ]
    targets = spark.createDataFrame(
        [(10, "dn-1", "/a", None, at(-9), True), (11, "dn-2", "/b", "ops", at(-9), True), (12, "dn-3", "/c", None, at(-9), False)],
        TARGETS_SCHEMA,
    )
    src, store, ckpt = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    stream = spark.readStream.schema(APPEND_REQUESTS_SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    )
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, APPEND_REQUESTS_SCHEMA).coalesce(1).write.parquet(f"{src}/wave-{i}")
        rs.run_append_stream(stream.parquet(src), targets, store, ckpt)
    accepted = sorted((r.request_id, r.target_id, r.value) for r in rs.read_accepted(spark, store).collect())
    assert accepted == [(1, 10, "x"), (2, 11, None), (5, 10, "two\nlines")]
    lines = sorted((r.target_id, r.value) for r in rs.target_lines(spark, store).collect())
    assert lines == [(10, "lines"), (10, "two"), (10, "x"), (11, "")]
    rejected = sorted((r.request_id, r.reason) for r in rs.rejected_requests(spark, store).collect())
    assert rejected == [(3, "unknown_target"), (4, "inactive_target")]


def test_append_stream_touches_only_the_requests_of_a_batch(spark, tmp_path):
    from trigon.sources.tables import APPEND_REQUESTS_SCHEMA, TARGETS_SCHEMA
    from trigon.streaming import record_streams as rs

    targets = spark.createDataFrame([(10, "dn-1", "/a", None, at(-9), True)], TARGETS_SCHEMA)
    src, store, ckpt = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    stream = spark.readStream.schema(APPEND_REQUESTS_SCHEMA).option("recursiveFileLookup", "true")
    for first, last in [(0, 500), (498, 503)]:
        rows = [(i, 10, "a", f"line {i}", 1, at(first), at(first + 0.1)) for i in range(first, last)]
        spark.createDataFrame(rows, APPEND_REQUESTS_SCHEMA).write.parquet(f"{src}/from-{first}")
        query = rs.run_append_stream(stream.parquet(src), targets, store, ckpt)
    state = max((p["stateOperators"][0] for p in query.recentProgress if p["numInputRows"]), key=lambda s: s["numRowsTotal"])
    assert (state["numRowsUpdated"], state["numRowsTotal"]) == (5, 503)

    # A batch whose decisions were stored before the stop, and whose progress was not, is replayed.
    (tmp_path / "ckpt" / "commits" / "1").unlink()
    (tmp_path / "ckpt" / "commits" / ".1.crc").unlink(missing_ok=True)
    rs.run_append_stream(stream.parquet(src), targets, store, ckpt)
    assert sorted(r.value for r in rs.target_lines(spark, store).collect()) == sorted(f"line {i}" for i in range(503))


def test_edge_file_ingest_numbers_lines_and_quarantines(spark, tmp_path):
    from trigon.streaming import record_streams as rs

    watch, store, ckpt = tmp_path / "watch", str(tmp_path / "store"), str(tmp_path / "ckpt")
    (watch / "day1").mkdir(parents=True)
    (watch / "day1" / "a.txt").write_bytes(b"# src dst\r\n1 2\r\n\r\n3\t4 5\r\n")
    rs.run_edge_file_ingest(spark, str(watch), store, ckpt)
    (watch / "day2").mkdir()
    (watch / "day2" / "b.txt").write_bytes("  x   007\n\nlone\n9 9".encode())
    rs.run_edge_file_ingest(spark, str(watch), store, ckpt)
    rs.run_edge_file_ingest(spark, str(watch), store, ckpt)
    arcs = sorted(tuple(r) for r in rs.read_ingested_arcs(spark, store).collect())
    assert arcs == [("day1/a.txt", 2, "1", "2"), ("day2/b.txt", 1, "x", "007"), ("day2/b.txt", 4, "9", "9")]
    quarantine = sorted(
        (r.file_name, r.line_no, r.reason) for r in spark.read.parquet(f"{store}/quarantine/*").collect()
    )
    assert quarantine == [("day1/a.txt", 4, "token_count_3"), ("day2/b.txt", 3, "token_count_1")]
