import random

import pytest

from trigon.operators.components import connected_components


def brute(links):
    label = {x: x for link in links for x in link}
    changed = True
    while changed:
        changed = False
        for u, v in links:
            low = min(label[u], label[v])
            changed |= label[u] != low or label[v] != low
            label[u] = label[v] = low
    return label


@pytest.mark.parametrize("seed", range(3))
def test_random_links_match_brute_force(spark, seed):
    rng = random.Random(seed)
    links = [(a, b) for a, b in ((rng.randrange(60), rng.randrange(60)) for _ in range(35)) if a != b]
    links += links[:3] + [(i, i + 1) for i in range(100, 140)]  # repeats and one long chain
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == brute(links)


def test_self_links_nulls_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, 1), (None, 2), (3, None)], "u long, v long")
    assert connected_components(frame).collect() == []
    assert connected_components(frame.limit(0)).columns == ["id", "component"]
