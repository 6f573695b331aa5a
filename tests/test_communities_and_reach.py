"""Communities, reach, edge sets and sampled triangles against planted answers and small direct computations."""

import itertools
import random

import pytest

from tests.compare import assert_same, duckdb_over
from tests.conftest import scale_dir
from trigon.operators.edge_sets import common_neighbours_of, impact_per_set
from trigon.operators.sketches import sampled_triangle_estimate
from trigon.plans import edge_list_jobs as ej
from trigon.sources.storage import list_subfolders


def test_each_edge_set_is_judged_alone(spark):
    rng = random.Random(6)
    draw = lambda n: {tuple(sorted(rng.sample(range(18), 2))) for _ in range(n)}
    known, sets = draw(45), {"a": draw(30), "b": draw(3), "empty": set(), "whole": {(30, 31), (31, 32), (30, 32)}}
    n_triangles = lambda e: sum({(a, b), (b, c), (a, c)} <= e for a, b, c in itertools.combinations(sorted({x for p in e for x in p}), 3))
    edges = spark.createDataFrame(sorted(known), "u bigint, v bigint")
    rows = spark.createDataFrame([(k, *e) for k, s in sets.items() for e in s], "name string, u bigint, v bigint")
    names = spark.createDataFrame([(k,) for k in sets], "name string")
    got = {r.name: tuple(r)[1:] for r in impact_per_set(edges, rows, names, "name").collect()}
    assert got == {k: (len(s), len(s - known), n_triangles(known | s) - n_triangles(known)) for k, s in sets.items()}


def test_an_edge_of_many_sets_meets_its_common_neighbours_once(spark):
    edges = spark.createDataFrame([(a, b) for a in (1, 2) for b in range(10, 60)], "u bigint, v bigint")
    rows = spark.createDataFrame([(f"f{i}", 1, 2) for i in range(30)] + [("f0", 1, 99), ("f0", 2, 99), ("f1", 10, 11)], "name string, u bigint, v bigint")
    assert [tuple(r) for r in common_neighbours_of(edges, rows.where("u = 1 and v = 2")).collect()] == [(1, 2, 50)]
    got = {r.name: r.n_new_triangles for r in impact_per_set(edges, rows, rows.select("name").distinct(), "name").collect()}
    # f1 also closes 1-10-11 and 2-10-11.
    assert got == {f"f{i}": 50 for i in range(30)} | {"f0": 51, "f1": 52}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_file_impact_matches_sql(spark, scale):
    tables = scale_dir(scale)
    assert_same(ej.edge_file_impact(spark, tables), duckdb_over(tables), ej.EDGE_FILE_IMPACT_SQL)


def test_drawn_wedges_estimate_the_triangles(spark):
    rng = random.Random(8)
    edges = {tuple(sorted(rng.sample(range(150), 2))) for _ in range(4000)}
    links = {v: set() for v in range(150)}
    for a, b in edges:
        links[a].add(b)
        links[b].add(a)
    exact = sum(len(links[a] & links[b]) for a, b in edges) / 3
    frame = spark.createDataFrame(sorted(edges), "u bigint, v bigint")
    assert sampled_triangle_estimate(frame).first()[0] == exact
    for seed in range(4):
        got = sampled_triangle_estimate(frame, closed=2500, draws=2000, seed=seed).first()[0]
        assert got != exact and abs(got - exact) <= 0.1 * exact
