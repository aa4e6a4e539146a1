"""Bucketed inventories: same results as the plain tables, without exchanging facts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chemledger.plans import buckets, classify, ingest, views
from chemledger.schemas import TABLES
from chemledger.sources.buckets import BY_BUCKET, publish_bucketed
from chemledger.sources.tables import Inventory, load
from conftest import duck, duck_rows, odd_dir, rows_of, sf_dir


def bucketed(spark, folder, **settings):
    inv = Inventory(spark, folder)
    tables = {n: getattr(inv, n) for n in TABLES if os.path.exists(f"{folder}/{n}.parquet")}
    return publish_bucketed(tables, tempfile.mkdtemp(prefix="run-"), **settings)


@pytest.fixture(scope="module")
def pair(spark):
    return sf_dir("sf0.01"), bucketed(spark, sf_dir("sf0.01"), buckets=8)


def exchanges(df):
    """Shuffles of the plan by what they distribute, without broadcasts."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in text.splitlines() if "Exchange hashpartitioning" in line]


@pytest.fixture
def large_tables(spark):
    """No table counts as small, as for a large inventory; lookups are still broadcast by the jobs."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", **BY_BUCKET}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


JOBS = [views.regulations_decoded, views.regulations_per_substance, classify.endpoint_evidence,
        classify.endpoint_verdicts, ingest.dedupe_regulation_links, buckets.substance_records]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_without_exchanging_facts(spark, pair, large_tables, job):
    plain, stored = (job(spark, folder) for folder in pair)
    assert any("subs_id" in line for line in exchanges(plain)) and not [e for e in exchanges(stored) if "subs_id" in e]
    assert rows_of(stored) == rows_of(plain)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bucket_inventory_matches_sql(spark, folder):
    path = odd_dir() if folder == "odd" else sf_dir(folder)
    assert rows_of(buckets.bucket_inventory(spark, path)) == duck_rows(duck(path), buckets.SUBSTANCE_RECORDS_SQL)


def test_another_session_opens_the_buckets(spark, pair, large_tables):
    for table in spark.catalog.listTables():
        if table.name.startswith("chemledger_"):
            spark.sql(f"DROP TABLE {table.name}")  # the files stay: the tables are external
    facts = load(spark, pair[1], "regulations")
    assert not exchanges(facts.groupBy("subs_id").count())
    assert facts.count() == load(spark, pair[0], "regulations").count()


def test_a_crowded_substance_and_missing_ids(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("subs_id"), "id")
    facts = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in TABLES["regulations"]])
    folder = publish_bucketed({"regulations": facts}, tempfile.mkdtemp(prefix="run-"), buckets=5)
    counts = load(spark, folder, "regulations").groupBy("subs_id").count()
    assert rows_of(counts) == rows_of(facts.groupBy("subs_id").count())
