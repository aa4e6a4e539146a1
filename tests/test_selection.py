"""Selection by rank against sorting, on made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from chemledger.operators import selection


@pytest.mark.parametrize("few", [3, 10_000])
def test_takes_the_first_rows_of_each_class(spark, monkeypatch, few):
    monkeypatch.setattr(selection, "FEW_ROWS", few)
    monkeypatch.setattr(selection, "RANGES", 16)
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.choice([rng.randrange(50), rng.randrange(10 ** 12)]) * 400 + i, i) for i in range(900)]
    df = spark.createDataFrame(rows, "grp string, v long, id long")
    by_class = {c: sorted(r[1:] for r in rows if r[0] == c) for c in ("a", "b", None)}
    quotas = {("a",): 0, ("b",): 77, (None,): 10 ** 6}
    order = [F.col("v"), F.col("id")]
    got = df.filter(selection.is_among_first(df, order, quotas, ["grp"])).collect()
    assert sorted(r["id"] for r in got) == sorted(i for (c,), n in quotas.items() for _, i in by_class[c][:n])
    for rank in (0, 450, 899, 900):
        want = {(): sorted(r[1:] for r in rows)[rank]} if rank < 900 else {}
        assert selection.rows_at(df, order, {(): rank}, []) == want


def test_odd_tables(spark):
    df = spark.createDataFrame([(5, i) for i in range(8)], "v long, id long")
    assert selection.rows_at(df, [F.col("v"), F.col("id")], {(): 6}, []) == {(): (5, 6)}
    assert selection.rows_at(df.limit(0), [F.col("v")], {(): 0}, []) == {}
