import numpy as np
from pyspark.sql import functions as F

from chemledger.llm.hard_negatives import mine_negatives, summaries


def brute_force(rows, every, positives, negatives):
    out = []
    for a, label, v in rows:
        if a % every:
            continue
        scored = sorted((-int(np.dot(v, w)), i, other == label) for i, other, w in rows if i != a and len(w) == len(v))
        for s, p, _ in [x for x in scored if x[2]][:positives]:
            fits = [(-t, i) for t, i, same in scored if not same and 30 * -s <= 100 * -t <= 90 * -s]
            out += [(a, p, rank, i, -s, t) for rank, (t, i) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def test_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(-40, 40, (6, 12))
    rows = [(i, int(rng.integers(0, 3)), (centres[i % 6] + rng.integers(-9, 9, 12)).tolist()) for i in range(700)]
    rows += [(i, i % 2, rows[10][2]) for i in range(700, 900)]  # many equal vectors: ties by id
    rows += [(1000 + i, 1, [i, 3]) for i in range(9)]  # another length
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    want = brute_force(rows, 50, 5, 10)
    for block in (300, 16384):
        got = mine_negatives(vectors, F.col("vec_id") % 50 == 0, block=block)
        assert sorted(map(tuple, got.collect())) == want
    assert len(want) > 300


def test_odd_rows(spark):
    rows = [(0, 1, [4, 4]), (0, 1, [4, 4]), (1, 1, [5, 5]), (2, 2, [2, 2]), (3, None, [2, 2]), (4, 2, None),
            (None, 2, [2, 2]), (5, 3, [-9, -9]), (6, 3, [1, 0])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    got = mine_negatives(vectors, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 2, 40, 16)]
    assert mine_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_summaries_bound_inner_products():
    x, y = np.random.default_rng(1).integers(-99, 99, (2, 50, 21))
    for (m, s), (n, t) in zip(summaries(x), summaries(y)):
        assert (np.abs((x * y).sum(1) - (m * n).sum(1)) <= (s * t).sum(1) + 1e-6).all()
