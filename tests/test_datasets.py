"""Class counts and guarantees of the split and rebalancing jobs on a made-up labelled set
of 348 negative and 51 positive rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from chemledger.operators import datasets as D
from chemledger.plans import datasets
from conftest import sf_dir


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, 1 if i % 7 == 0 and i < 357 else 0) for i in range(399)]
    df = spark.createDataFrame(rows, "subs_id bigint, activity int")
    assert Counter(a for _, a in rows) == {0: 348, 1: 51}
    return df


def _counts(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_rebalancing_counts(labelled):
    assert _counts(D.oversample(labelled), "activity") == {(0,): 348, (1,): 348}
    under = D.undersample(labelled)
    assert _counts(under, "activity") == {(0,): 51, (1,): 51}
    assert under.filter("activity = 1").count() == 51
    assert _counts(D.replicate_class(labelled, 1, 2), "activity") == {(0,): 348, (1,): 102}
    assert _counts(D.replicate_class(labelled, 1, 3), "activity") == {(0,): 348, (1,): 153}


def test_split_sizes_and_shares(labelled):
    split = D.stratified_split(labelled, 0.8, 0.2, 42)
    c = _counts(split, "split", "activity")
    assert c[("train", 0)] + c[("train", 1)] == 319
    assert c[("test", 0)] + c[("test", 1)] == 80
    assert split.select("subs_id").distinct().count() == split.count()
    assert c[("train", 1)] == 41 and c[("test", 1)] == 10


def test_split_is_stable_under_repartitioning(labelled):
    a = sorted(tuple(r) for r in D.stratified_split(labelled).collect())
    b = sorted(tuple(r) for r in D.stratified_split(labelled.repartition(7)).collect())
    assert a == b


def test_prepare_keeps_splits_apart(labelled):
    out = D.prepare_training_sets(labelled, correction="subsampling")
    c = _counts(out, "split", "activity")
    assert c[("train", 0)] == c[("train", 1)] and c[("test", 0)] == c[("test", 1)]
    split = {r["subs_id"]: r["split"] for r in D.stratified_split(labelled).collect()}
    assert all(split[r["subs_id"]] == r["split"] for r in out.collect())


@pytest.mark.parametrize("rebalance_test", [True, False])
def test_smoteenn_correction_stays_inside_splits(labelled, rebalance_test):
    described = labelled.withColumn("features", F.array(F.col("subs_id").cast("double"), F.lit(0.0)))
    out = D.prepare_training_sets(described, correction="smoteenn", rebalance_test=rebalance_test).collect()
    split = {r["subs_id"]: r["split"] for r in D.stratified_split(labelled).collect()}
    assert all(split[r["subs_id"]] == r["split"] for r in out if r["subs_id"] is not None)
    assert {r["split"] for r in out if r["synthetic"]} == ({"train", "test"} if rebalance_test else {"train"})
    if not rebalance_test:
        assert Counter(r["split"] for r in out)["test"] == Counter(split.values())["test"]


def test_one_split_keeps_the_shares_of_every_label(spark):
    rows = [(f"C{i}", int(i % 3 == 0), int(i % 7 == 0), int(i == 5)) for i in range(399)]
    labels = ["a", "b", "c"]
    df = spark.createDataFrame(rows, "structure string, a int, b int, c int")
    out = D.multi_label_split(df, labels)
    split = {r["structure"]: r["split"] for r in out.collect()}
    assert len(split) == out.count() == 399 and Counter(split.values())["train"] == 399 * 8 // 10
    for combination, n in Counter(r[1:] for r in rows).items():
        train = sum(split[r[0]] == "train" for r in rows if r[1:] == combination)
        assert n * 8 // 10 <= train <= -(-n * 8 // 10)
    assert {r["structure"]: r["split"] for r in D.multi_label_split(df.orderBy(F.rand(1)), labels).collect()} == split


def test_molecules_share_the_labels_of_their_substances(spark):
    rows = datasets.activity_labels(spark, sf_dir("sf0.001")).collect()
    want = {(r["structure"], r["endpoint"]): 0 for r in rows} | {(r["structure"], r["endpoint"]): 1 for r in rows if r["activity"]}
    out = datasets.multi_endpoint_split(spark, sf_dir("sf0.001")).collect()
    assert {(r["structure"], e): r[e] for r in out for e in D.LABEL_ENDPOINTS} == want
    assert len(out) == len({r["structure"] for r in rows})


def test_several_tasks_write_a_large_class(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"  # would join partitions as small as these
    before = spark.conf.get(coalesce)
    try:
        spark.conf.set(coalesce, "false")
        written = datasets.partition_by_activity(spark, sf_dir("sf0.001"))
    finally:
        spark.conf.set(coalesce, before)
    files = written.select("endpoint", "activity", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("endpoint", "activity").count().agg(F.max("count")).first()[0] > 1
