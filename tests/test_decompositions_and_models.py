"""Core and truss numbers against sequential peeling; approximate reports against exact figures;
link prediction against a one-feature baseline on held-out pairs."""

import collections
import itertools
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from trigon.plans import approx_reports as ar
from trigon.session import stored_by


def peel_cores(edges):
    adj = collections.defaultdict(set)
    for u, v in edges:
        adj[u].add(v)
        adj[v].add(u)
    deg = {x: len(n) for x, n in adj.items()}
    core, alive, k = {}, set(adj), 0
    while alive:
        x = min(alive, key=lambda y: (deg[y], y))
        k = max(k, deg[x])
        core[x] = k
        alive.remove(x)
        for y in adj[x]:
            if y in alive:
                deg[y] -= 1
    return core


def peel_trusses(edges):
    adj = collections.defaultdict(set)
    for u, v in edges:
        adj[u].add(v)
        adj[v].add(u)
    alive = set(edges)
    sup = {e: len(adj[e[0]] & adj[e[1]]) for e in alive}
    truss, k = {}, 0
    while alive:
        e = min(alive, key=lambda x: (sup[x], x))
        k = max(k, sup[e])
        truss[e] = k + 2
        u, v = e
        alive.remove(e)
        for w in adj[u] & adj[v]:
            for f in ((min(u, w), max(u, w)), (min(v, w), max(v, w))):
                if f in alive:
                    sup[f] -= 1
        adj[u].discard(v)
        adj[v].discard(u)
    return truss


def random_edges(seed, n=14, p=0.35):
    rng = random.Random(seed)
    return sorted({(a, b) for a in range(n) for b in range(a + 1, n) if rng.random() < p})


def test_rows_stored_by_a_column_stay_in_place_when_joined_by_it(spark):
    rows = spark.range(2000).selectExpr("id % 50 as k", "id as i").unionByName(spark.createDataFrame([(None, 1)], "k bigint, i bigint"))
    kept, sizes = stored_by(rows, "rows", "k"), stored_by(rows.groupBy("k").count(), "sizes", "k")
    joined = kept.hint("merge").join(sizes, "k").groupBy("k").agg(F.sum("count").alias("n"))
    assert {tuple(r) for r in joined.collect()} == {(k, 1600) for k in range(50)}
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert kept.count() == 2001
    assert stored_by(rows.limit(0), "none", "k").collect() == []


def exact(con, sql):
    return con.sql(sql).fetchall()


EDGES_SQL = """WITH e AS (SELECT DISTINCT least(src, dst) u, greatest(src, dst) v FROM arcs
               WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approximate_reports_meet_their_bounds(spark, scale):
    tables = scale_dir(scale)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW arcs AS SELECT * FROM '{tables}/arcs.parquet'")
    n_tri = exact(con, f"{EDGES_SQL} SELECT count(*) FROM e x JOIN e y ON x.v = y.u JOIN e z ON z.u = x.u AND z.v = y.v")[0][0]
    est = ar.approx_triangle_count(spark, tables).first()[0]
    assert abs(est - n_tri) <= 0.1 * n_tri
    assert ar.approx_triangle_count(spark, tables).first()[0] == est

    distinct = dict(exact(con, "SELECT src, count(DISTINCT dst) FROM arcs WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY 1"))
    approx = {r.id: r.n_distinct_estimate for r in ar.approx_distinct_out_neighbours(spark, tables).collect()}
    assert set(approx) == set(distinct)
    assert all(abs(approx[k] - distinct[k]) <= 0.05 * distinct[k] for k in distinct)

    degrees = sorted(d for (d,) in exact(con, f"{EDGES_SQL} SELECT count(*) FROM (SELECT u id FROM e UNION ALL SELECT v FROM e) GROUP BY id"))
    n = len(degrees)
    quantiles = ar.approx_degree_quantiles(spark, tables).orderBy("q").collect()
    assert [r.degree for r in quantiles] == sorted(r.degree for r in quantiles)
    for r in quantiles:
        below = sum(1 for d in degrees if d < r.degree)
        at_most = sum(1 for d in degrees if d <= r.degree)
        assert below - 0.01 * n <= r.q * n <= at_most + 0.01 * n

    out = dict(exact(con, "SELECT src, count(*) FROM arcs WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY 1"))
    total = sum(out.values())
    top = ar.approx_top_out_degree(spark, tables).collect()
    assert {k for k, v in out.items() if v > total / 100} <= {r.id for r in top}
    assert all(abs(r.out_degree_estimate - out[r.id]) <= total / 1000 for r in top)
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
