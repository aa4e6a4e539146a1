"""Numbered results must not depend on how many partitions or buckets the session uses."""

from __future__ import annotations

import pytest

from chemledger.plans import  ingest
from conftest import rows_of, sf_dir


def test_bucketed_numbering_equals_one_window(spark):
    """The bucketed path (used above the small-input bound) against one ordinary window,
    on an input that is itself a shuffle result, with and without labels."""
    from pyspark.sql import functions as F

    from chemledger.operators.numbering import carry_forward, number_rows
    regs = spark.read.parquet(sf_dir("sf0.01") + "/regulations.parquet")
    keyed = regs.groupBy("subs_id", "regulation_id").agg(F.min("id").alias("first")).withColumn(
        "label", F.col("subs_id") % 3)
    order = [F.col("first"), F.col("subs_id"), F.col("regulation_id")]
    for by in ([], ["label"]):
        small = rows_of(number_rows(keyed, order, "n", start=5, by=by))
        for b in (1, 4, 11):
            assert rows_of(number_rows(keyed, order, "n", start=5, by=by, buckets=b)) == small
    value = F.when(F.col("regulation_id") % 7 == 0, F.col("regulation_id"))
    one = rows_of(carry_forward(keyed, order, value, "carried", buckets=1))
    assert rows_of(carry_forward(keyed, order, value, "carried", buckets=9)) == one
