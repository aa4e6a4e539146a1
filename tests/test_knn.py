"""The neighbour join and SMOTE-ENN against brute force, on made-up rows."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from chemledger.operators import knn
from chemledger.operators import neighbours as N
from chemledger.plans.read_across import suggest_from_neighbours

SCHEMA = "id long, features array<double>"


def points(rng, n, first=0):
    """Families that lie close together, with ties, a crowded spot and rows that can't take part."""
    centres = [[rng.randrange(100) for _ in range(8)] for _ in range(12)]
    rows = [(first + i, [float(c + rng.randrange(3)) for c in rng.choice(centres)]) for i in range(n)]
    rows += [(first + n + i, [1.0] * 8) for i in range(n // 2)]
    return rows + [(first + 2 * n, None), (first + 2 * n + 1, [1.0] * 7 + [math.nan]), (first + 2 * n + 2, [])]


def brute_force(queries, rows, k):
    usable = lambda x: bool(x) and all(map(math.isfinite, x))
    out = []
    for q, x in queries:
        if usable(x):
            near = sorted((math.dist(x, y), i) for i, y in rows if i != q and usable(y))[:k]
            out += [(q, rank, i) for rank, (_, i) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("part_rows", [50, 8192])
def test_matches_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(knn, "PART_ROWS", part_rows)
    rng = random.Random(4)
    rows = points(rng, 400)
    queries = rows[::3] + points(rng, 60, first=5000)
    got = knn.nearest_rows(spark.createDataFrame(queries, SCHEMA), spark.createDataFrame(rows, SCHEMA), 5)
    assert sorted((r["query_id"], r["rank"], r["id"]) for r in got.collect()) == brute_force(queries, rows, 5)


def test_every_row_asks_across_many_areas(spark, monkeypatch):
    monkeypatch.setattr(knn, "AREA_ROWS", 40)
    rows = points(random.Random(6), 300)
    df = spark.createDataFrame(rows, SCHEMA)
    got = knn.nearest_rows(df, df, 3)
    assert sorted((r["query_id"], r["rank"], r["id"]) for r in got.collect()) == brute_force(rows, rows, 3)


def test_one_product_stands_for_all_pairs_of_a_cell(monkeypatch):
    """Only rows that may be near are measured; sorting all distances of a cell took most of the time."""
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(300, 8)), rng.normal(size=(900, 8))
    monkeypatch.setattr(knn, "distances", None)
    query, away, ids = knn._within(x, np.full(300, np.inf), np.arange(300) + 5000, y, np.arange(900), 3)
    true = np.sqrt(((x[:, None] - y) ** 2).sum(2))
    assert query.tolist() == np.repeat(np.arange(300), 3).tolist()
    assert ids.reshape(300, 3).tolist() == true.argsort(1)[:, :3].tolist()


def test_cells_come_from_one_product_with_all_pivots(monkeypatch):
    """Measuring every pivot one dimension at a time took most of the time on many rows."""
    rng = np.random.default_rng(5)
    pivots, x = rng.normal(size=(40, 8)) + 100, rng.normal(size=(500, 8)) + 100
    true = np.sqrt(((x[:, None] - pivots) ** 2).sum(2))
    rows = pa.RecordBatch.from_arrays([pa.array(range(500)), pa.array(x.tolist()), pa.array([0.5] * 500)],
                                      names=["id", "features", "limit"])
    assign, visit = knn._cells_of(pivots, np.arange(40)), knn._visits(pivots, np.full(40, 9.0), np.full((40, 4), 5.0), k=4)
    monkeypatch.setattr(knn, "distances", None)
    placed, = assign([rows])
    assert placed.column("home").to_pylist() == true.argmin(1).tolist()
    assert np.allclose(placed.column("away").to_numpy(), true.min(1), rtol=1e-12)
    visits = {(r["id"], r["cell"]) for batch in visit([rows]) for r in batch.to_pylist()}
    assert {(i, c) for i, c in enumerate(true.argmin(1).tolist())} <= visits and len(visits) < 500 * 40


def test_few_rows(spark):
    rows = spark.createDataFrame([(1, [0.0]), (2, [3.0])], SCHEMA)
    assert [tuple(r) for r in knn.nearest_rows(rows.limit(1), rows, 5).collect()] == [(1, 1, 2, 3.0)]
    assert knn.nearest_rows(rows, rows.limit(0), 5).count() == 0


def test_far_cells_are_not_visited():
    pivots = np.arange(40.0)[:, None] * 1000
    queries = pa.RecordBatch.from_arrays([pa.array(range(40)), pa.array((pivots + 3).tolist())], names=["id", "features"])
    visit = knn._visits(pivots, np.full(40, 9.0), np.full((40, 4), 5.0), k=4)
    assert [r for batch in visit([queries]) for r in batch.column("cell").to_pylist()] == list(range(40))


def test_a_known_limit_spares_cells_that_only_their_radius_brings_near():
    pivots = np.array([(float(i), float(j)) for i in range(10) for j in range(10)])
    queries = pa.RecordBatch.from_arrays([pa.array(range(100)), pa.array(pivots.tolist()), pa.array([0.1] * 100)],
                                         names=["id", "features", "limit"])
    visit = knn._visits(pivots, np.full(100, 3.0), np.full((100, 4), 0.5), k=4)
    assert [r for batch in visit([queries]) for r in batch.column("cell").to_pylist()] == list(range(100))


def test_a_searched_area_is_not_visited_again():
    """Most queries find all their neighbours there; each further visit shuffles the query again."""
    pivots = np.arange(6.0)[:, None]
    queries = pa.RecordBatch.from_arrays([pa.array([7, 8]), pa.array([[2.0], [2.0]]), pa.array([1.5, 1.5]), pa.array([2, -1])],
                                         names=["id", "features", "limit", "cell"])
    visit = knn._visits(pivots, np.full(6, 0.5), np.full((6, 4), 0.1), 4, np.array([0, 2, 4]))
    assert [(r["id"], r["cell"]) for b in visit([queries]) for r in b.to_pylist()] == [(7, 0), (7, 4), (8, 0), (8, 2), (8, 4)]


@pytest.mark.parametrize("part_rows", [50, 8192])
def test_found_rows_bring_columns_along(spark, monkeypatch, part_rows):
    monkeypatch.setattr(knn, "AREA_ROWS", 60)
    monkeypatch.setattr(knn, "PART_ROWS", part_rows)
    rows = points(random.Random(8), 200)
    df = spark.createDataFrame([(i, x, f"row {i}") for i, x in rows], f"{SCHEMA}, name string")
    got = knn.nearest_rows(df, df, 4, bring=["name"]).collect()
    assert sorted((r["query_id"], r["rank"], r["id"]) for r in got) == brute_force(rows, rows, 4)
    assert all(r["name"] == f"row {r['id']}" for r in got)


def test_all_rows_of_a_repeated_neighbour_vote(spark):
    verdicts = [(1, "YES"), (2, "NO"), (2, "NO"), (3, "YES"), (4, "Pending"), (5, None), (None, "YES"), (6, "Pending")]
    verdicts = spark.createDataFrame([(i, "PBT", v) for i, v in verdicts] + [(1, "vPvB", "Pending"), (2, "vPvB", "NO")],
                                     "subs_id long, endpoint string, verdict string")
    descriptors = spark.createDataFrame([(i, [float(i)] * 8) for i in range(1, 6)] + [(3, [9.0] * 8), (6, None), (None, [1.0] * 8)],
                                        "subs_id long, descriptors array<double>")
    got = suggest_from_neighbours(verdicts, descriptors, k=3).collect()
    assert sorted((r["subs_id"], r["endpoint"], r["suggested"], r["neighbours"]) for r in got) == [
        (1, "vPvB", "NO", [2]), (4, "PBT", "NO", [3, 3, 2, 2, 2, 2])]


def test_smote_balances_and_enn_keeps_agreeing_rows(spark):
    rng = random.Random(2)
    rows = [(i, int(i % 5 == 0), [rng.random() + 3 * (i % 5 == 0), rng.random()]) for i in range(200)]
    df = spark.createDataFrame([*rows, (900, 1, None)], "subs_id long, activity int, features array<double>")
    balanced = N.smote(df, k=5, seed=0)
    assert {r["activity"]: r["count"] for r in balanced.groupBy("activity").count().collect()} == {0: 160, 1: 160}
    made = balanced.filter("synthetic").collect()
    assert len(made) == 120 and all(r["subs_id"] is None and 3 <= r["features"][0] <= 4 for r in made)
    everything = [(i, r["activity"], r["features"]) for i, r in enumerate(balanced.collect())]
    agrees = lambda i, a, x: all(b == a for _, b in sorted((math.dist(x, y), b) for j, b, y in everything if j != i)[:3])
    want = sorted((a, x) for i, a, x in everything if agrees(i, a, x))
    assert sorted((r["activity"], r["features"]) for r in N.edited_nearest_neighbours(balanced, 3).collect()) == want
