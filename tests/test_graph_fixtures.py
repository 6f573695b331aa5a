"""Hand-sized graphs with known answers, brute-force property tests, and plan-shape guards."""

import itertools
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trigon.operators import graph as g
from trigon.operators import triangles as t
from trigon.sources.edge_list import LONG_IDS, STRING_IDS, parse_edge_list

N = None
# name: (arcs, edges, wedges none/id/degree, triangles any, triangles mutual)
GRAPHS = {
    "empty": ([], 0, (0, 0, 0), 0, 0),
    "loops": ([(1, 1), (2, 2)], 0, (0, 0, 0), 0, 0),
    "path": ([(1, 2), (2, 3)], 2, (1, 0, 0), 0, 0),
    "cycle3": ([(1, 2), (2, 3), (3, 1)], 3, (3, 1, 1), 1, 0),
    "transitive3": ([(1, 2), (1, 3), (2, 3)], 3, (3, 1, 1), 1, 0),
    "mutual3": ([(1, 2), (2, 1), (2, 3), (3, 2), (1, 3), (3, 1)], 3, (3, 1, 1), 1, 1),
    "dirty3": ([(1, 2), (1, 2), (2, 3), (2, 3), (3, 1), (3, 1), (3, 3), (1, N), (N, 2)], 3, (3, 1, 1), 1, 0),
    "square": ([(1, 2), (2, 3), (3, 4), (4, 1)], 4, (4, 1, 1), 0, 0),
    "diamond": ([(1, 2), (1, 3), (2, 3), (2, 4), (3, 4)], 5, (8, 2, 2), 2, 0),
    "star": ([(1, 2), (1, 3), (1, 4), (1, 5)], 4, (6, 6, 0), 0, 0),
    "k4": ([(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)], 6, (12, 4, 4), 4, 0),
}


def arcs_of(spark, rows):
    return spark.createDataFrame(rows, "src bigint, dst bigint")


def scalar(df):
    return df.collect()[0][0]


def wedge_sum(edges, order):
    return sum(r.n_wedges for r in t.virtual_edges(edges, order).collect())


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_hand_graph(spark, name):
    rows, n_edges, wedges, tri_any, tri_mutual = GRAPHS[name]
    arcs = arcs_of(spark, rows)
    edges = g.undirected_edges(arcs)
    assert edges.count() == n_edges
    assert tuple(wedge_sum(edges, o) for o in (t.NONE, t.ID, t.DEGREE)) == wedges
    assert tuple(scalar(t.wedge_total(edges, o)) for o in (t.NONE, t.ID, t.DEGREE)) == wedges
    assert scalar(t.triangle_count(edges)) == tri_any
    assert scalar(t.triangle_count(g.undirected_edges(arcs, g.MUTUAL))) == tri_mutual
    assert t.triangles(edges).count() == tri_any


def test_row_level_expectations(spark):
    dirty3 = arcs_of(spark, GRAPHS["dirty3"][0])
    assert sorted(tuple(r) for r in g.out_degree(dirty3).collect()) == [(1, 2), (2, 2), (3, 3)]
    assert sorted(tuple(r) for r in g.out_degree(dirty3, distinct=True).collect()) == [(1, 1), (2, 1), (3, 2)]
    diamond = g.undirected_edges(arcs_of(spark, GRAPHS["diamond"][0]))
    assert sorted(tuple(r) for r in t.virtual_edges(diamond, t.DEGREE).collect()) == [(2, 3, 2, True)]
    assert sorted(tuple(r) for r in t.virtual_edges(diamond, t.ID).collect()) == [(2, 3, 1, True), (3, 4, 1, True)]
    square = g.undirected_edges(arcs_of(spark, GRAPHS["square"][0]))
    assert sorted(tuple(r) for r in t.virtual_edges(square, t.DEGREE).collect()) == [(2, 4, 1, False)]
    assert sorted(tuple(r) for r in t.triangles(diamond).collect()) == [(1, 2, 3), (2, 3, 4)]


def test_edge_list_text_fixture(spark):
    text = "# comment\n1 2\n2\t3\r\n\t3   1 \n\n4\n5 6 7\nx 1\n007 1\n"
    lines = spark.createDataFrame([(v,) for v in text.split("\n")], "value string")
    longs = sorted(tuple(r) for r in parse_edge_list(lines, LONG_IDS).collect())
    assert longs == [(1, 2), (2, 3), (3, 1), (7, 1)]
    strings = sorted(tuple(r) for r in parse_edge_list(lines, STRING_IDS).collect())
    assert strings == sorted([("1", "2"), ("2", "3"), ("3", "1"), ("x", "1"), ("007", "1")])


def brute_triangles(pairs):
    adj = {}
    for a, b in pairs:
        if a is None or b is None or a == b:
            continue
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    return {
        (a, b, c)
        for a, b, c in itertools.combinations(sorted(adj), 3)
        if b in adj[a] and c in adj[a] and c in adj[b]
    }


arc_lists = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 9)), st.one_of(st.none(), st.integers(0, 9))), max_size=40
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=arc_lists, seed=st.integers(0, 10_000))
def test_triangles_match_brute_force_and_invariants(spark, rows, seed):
    arcs = arcs_of(spark, rows)
    edges = g.undirected_edges(arcs)
    want = brute_triangles(rows)
    got = {tuple(r) for r in t.triangles(edges).collect()}
    assert got == want
    n = len(want)
    closing = t.virtual_edges(edges, t.DEGREE).where("is_edge").collect()
    assert sum(r.n_wedges for r in closing) == n
    common = t.virtual_edges(edges, t.NONE).where("is_edge").collect()
    assert sum(r.n_wedges for r in common) == 3 * n
    # Relabel, reverse and duplicate: the count stays.
    rng = random.Random(seed)
    perm = list(range(10))
    rng.shuffle(perm)
    moved = [(None if b is None else perm[b], None if a is None else perm[a]) for a, b in rows] * 2
    assert scalar(t.triangle_count(g.undirected_edges(arcs_of(spark, moved)))) == n
    degrees = g.degree(edges).collect()
    assert sum(r.degree for r in degrees) == 2 * edges.count()
    mutual = {tuple(r) for r in g.undirected_edges(arcs, g.MUTUAL).collect()}
    assert mutual <= {tuple(r) for r in edges.collect()}


def test_star_has_no_degree_ordered_wedges(spark):
    star = g.undirected_edges(arcs_of(spark, [(0, i) for i in range(1, 400)]))
    assert scalar(t.wedge_total(star, t.DEGREE)) == 0
    assert scalar(t.wedge_total(star, t.NONE)) == 399 * 398 // 2


def test_small_blocks_split_a_hub_and_keep_every_pair(spark):
    from trigon.operators.pairs import pairs_within_groups

    items = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 7), (2, 8)], "apex bigint, nbr bigint")
    pairs = pairs_within_groups(items, "apex", "nbr", block_size=8).collect()
    got = sorted((r.apex, r.u, r.v) for r in pairs)
    want = sorted([(1, a, b) for a, b in itertools.combinations(range(50), 2)] + [(2, 7, 8)])
    assert got == want


def test_plans_have_no_cartesian_product_or_python(spark):
    arcs = arcs_of(spark, GRAPHS["k4"][0])
    edges = g.undirected_edges(arcs)
    for df in (t.triangle_count(edges), t.virtual_edges(edges, t.NONE), t.edge_support(edges), t.vertex_triangles(edges)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hub_degrees_come_from_a_bounded_broadcast(spark, monkeypatch):
    from trigon.operators import keyed

    monkeypatch.setattr(keyed, "HOT_SHARE", 4)  # tiny graph: a vertex with over a quarter of the rows is hot
    rows = [(0, i) for i in range(1, 30)] + [(i, i + 1) for i in range(1, 29)]
    edges = g.undirected_edges(arcs_of(spark, rows))
    got = {(r.u, r.v): (r.du, r.dv) for r in g.with_degrees(edges).collect()}
    deg = {0: 29, 1: 2, 29: 2}
    want = {(u, v): (deg.get(u, 3), deg.get(v, 3)) for u, v in [(0, i) for i in range(1, 30)] + [(i, i + 1) for i in range(1, 29)]}
    assert got == want
    plan = g.with_degrees(edges)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Subquery" in plan
    assert scalar(t.triangle_count(edges)) == 28
