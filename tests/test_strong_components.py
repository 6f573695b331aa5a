import random

import pytest

from tests.compare import assert_same, duckdb_over
from trigon.operators import strong_components as strong
from trigon.operators.strong_components import strong_components


def brute(links):
    """The smallest vertex that each vertex reaches and is reached by."""
    ahead = {}
    for a, b in links:
        ahead.setdefault(a, set()).add(b)
        ahead.setdefault(b, set())
    reach = {}
    for start in ahead:
        seen, todo = {start}, [start]
        while todo:
            todo += (new := ahead[todo.pop()] - seen)
            seen |= new
        reach[start] = seen
    return {a: min(b for b in reach[a] if a in reach[b]) for a in ahead}


def found(spark, links):
    return {r["id"]: r["component"] for r in strong_components(spark.createDataFrame(links, "src long, dst long")).collect()}


@pytest.mark.parametrize("seed, n, m", [(0, 40, 60), (1, 60, 75), (2, 30, 90)])
def test_random_links_match_brute_force(spark, seed, n, m):
    rng = random.Random(seed)
    links = [(a, b) for a, b in ((rng.randrange(-5, n), rng.randrange(-5, n)) for _ in range(m)) if a != b]
    assert found(spark, links + links[:5]) == brute(links)


def test_long_cycles_and_chains_beside_dense_groups(spark):
    rng = random.Random(7)
    cycle = [(i, i + 1) for i in range(100, 190)] + [(190, 100)]
    chain = [(i + 1, i) for i in range(500, 590)]
    dense = [(a, b) for a in range(12) for b in rng.sample(range(12), 4) if a != b]
    other = [(a + 20, b + 20) for a, b in dense]
    links = cycle + chain + dense + other + [(3, 25), (5, 150), (150, 550)]
    assert found(spark, links) == brute(links)


def test_self_links_nulls_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, 1), (None, 2), (3, None)], "src long, dst long")
    assert strong_components(frame).collect() == []
    assert strong_components(frame.limit(0)).columns == ["id", "component"]


def test_the_largest_component_is_gathered_before_links_are_shortened(spark):
    rng = random.Random(9)
    dense = [(a, b) for a in range(60) for b in rng.sample(range(60), 8) if a != b]
    tail = [(0, 100), (100, 101), (101, 102), (102, 101), (200, 5)]
    frame = spark.createDataFrame(dense + tail, "src long, dst long")
    left, best, members = strong._gathered(frame)
    heir = best.first()["id"]
    assert {r["id"] for r in members.collect()} == set(range(60))
    assert {tuple(r) for r in left.collect()} == {(heir, 100), *tail[1:4], (200, heir)}
    assert found(spark, dense + tail) == brute(dense + tail)
