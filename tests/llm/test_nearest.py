import numpy as np
from pyspark.sql import functions as F

from chemledger.llm.nearest import dual_tree_search, quantised, top_k


def brute_force(rows, asked, k):
    out = []
    for q, v in rows:
        if asked(q):
            near = sorted((-int(np.dot(v, w)), i) for i, w in rows if i != q and len(w) == len(v))[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(out)


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-9, 9, 4 if i % 40 else 2).tolist()) for i in range(600)]
    rows += [(i, rows[7][1]) for i in range(600, 900)]  # many equal vectors: ties by id
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_k(vectors, F.col("vec_id") % 20 == 3, k=5, block=250)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 20 == 3, 5)


def test_a_repeated_query_asks_once(spark):
    rows = [(0, [1, 0]), (0, [1, 0]), *((i, [i, 1]) for i in range(1, 8))]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_k(vectors, F.col("vec_id") == 0, k=5).orderBy("rank").collect()
    assert [r["score"] for r in got] == [7, 6, 5, 4, 3]


def test_trees_skip_nothing_they_need():
    rng = np.random.default_rng(4)
    centres = rng.integers(-500, 500, (12, 8))
    points = centres[rng.integers(0, 12, 4000)] + rng.integers(-20, 20, (4000, 8))
    best = dual_tree_search(points[:300], np.arange(300), points, np.arange(4000), 5)
    scores = points[:300] @ points.T
    scores[np.arange(300), np.arange(300)] = np.iinfo(np.int64).min
    assert (best.scores == -np.sort(-scores.astype(float), axis=1)[:, :5]).all()


def test_incomplete_vectors_take_no_part(spark):
    rows = [(0, [0.5, -0.001]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 0.0]),
            (5, [1.0, 1.0]), (None, [1.0, 1.0]), (6, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select(
        "vec_id", quantised(F.col("embedding")).alias("vector"))
    got = sorted(map(tuple, top_k(vectors, F.col("vec_id") >= 0, k=5).collect()))
    assert got == [(0, 1, 5, 128 * 256 - 256), (5, 1, 0, 128 * 256 - 256)]
    assert top_k(vectors.limit(0), F.lit(True), k=5).count() == 0
