"""Connected components without collecting edges."""

import random

from chemledger.operators import components


def test_components_of_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(103, 101), (101, 102), (7, 7)]
    got = dict(components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {101: 101, 102: 101, 103: 101}


def test_random_links_match_a_sequential_search(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(400 + i, 400) for i in range(30)]
    low = {n: n for e in edges if e[0] != e[1] for n in e}
    for _ in low:
        for a, b in edges:
            if a != b:
                low[a] = low[b] = min(low[a], low[b])
    got = components.connected_components(spark.createDataFrame(edges * 2, "a long, b long")).collect()
    assert dict(got) == low and len(got) == len(low)


def test_finished_components_leave_the_rounds(spark, monkeypatch):
    """Most components are finished at once; shuffling them in every round took most of the time."""
    sizes, step = [], components._towards_smallest
    monkeypatch.setattr(components, "_towards_smallest", lambda edges: sizes.append(edges.count()) or step(edges))
    edges = [(10 * i, 10 * i + j) for i in range(30) for j in (1, 2, 3)] + [(1000, 1002), (1001, 1002)]
    assert dict(components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())[1002] == 1000
    assert max(sizes) == 2 and sizes[-1] == 0
