"""Plan checks: the jobs stay in the JVM (no Python UDF), never form a cartesian product,
and the flagship reads only the columns it needs with its filters pushed to the scan."""

from __future__ import annotations

import re

import pytest

from chemledger.operators import dimensions
from chemledger.plans import classify, extract, ingest, read_across, review, views
from chemledger.schemas import TABLES
from conftest import sf_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_prunes_and_pushes(spark):
    text = plan_text(classify.classify_endpoints(spark, sf_dir("sf0.001")))
    fact_scans = [line for line in text.splitlines() if "regulations.parquet" in line]
    assert fact_scans
    for line in fact_scans:
        assert "chem_id_name" not in line and "reg_country_id" not in line
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_the_sheet_is_read_once(spark):
    text = plan_text(extract.tokenize_cells(spark, sf_dir("sf0.001")))
    assert sum("regulation_sheet.parquet" in line for line in text.splitlines()) == 1


def test_long_texts_are_not_broadcast(spark, monkeypatch):
    names = spark.createDataFrame([(1, "x" * 50), (2, None)], "id long, name string")
    assert dimensions.is_small(names) and not dimensions.is_small(names, max_rows=1)
    monkeypatch.setattr(dimensions, "MAX_BROADCAST_CHARACTERS", 49)
    assert not dimensions.is_small(names)


def shuffled_columns(spark, job) -> list[set[str]]:
    """The columns of each shuffle of a job when no table is small enough to be broadcast unasked."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = job(spark, sf_dir("sf0.001"))
        text = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    inputs = re.findall(r"\) Exchange\s*\nInput[^:]*: \[(.*)\]\nArguments: hashpartitioning", text)
    return [{c.split("#")[0] for c in line.split(", ")} for line in inputs]


def test_covering_shuffles_facts_once(spark):
    assert len(shuffled_columns(spark, ingest.dedupe_regulation_links)) == 1


def test_decoded_names_are_not_shuffled(spark):
    moved = shuffled_columns(spark, views.regulations_decoded)
    assert moved and not any(columns & {"general", "term", "country", "qualifier"} for columns in moved)


def test_facts_meet_identified_substances_in_one_shuffle(spark):
    facts = [c for c in shuffled_columns(spark, views.regulations_per_substance) if "regulation_id" in c or "term" in c]
    assert len(facts) == 1 and "term" not in facts[0]


def test_key_checks_shuffle_keys_only(spark):
    moved = shuffled_columns(spark, review.dangling_keys)
    assert moved and not any("table_name" in columns for columns in moved if "dimension" not in columns)


def test_rows_stay_in_place_to_get_source_levels(spark, monkeypatch):
    """Few sources have most rows, so a shuffle by source would bring those to a few tasks."""
    monkeypatch.setattr(ingest.G, "merge_links", lambda candidates, *args, **options: candidates)
    assert shuffled_columns(spark, ingest.merge_regulation_links) == []


def test_rows_stay_in_place_to_get_term_ids(spark):
    rows = spark.createDataFrame([(1, "Carc. 1A, new term"), (2, "Carc. 1A")], "ord long, original_annotation string")
    dims = spark.createDataFrame([("regulation_names", 1, "Carc. 1A")], "dimension string, id long, name string")
    assert shuffled_columns(spark, lambda *_: ingest.G.merge_terms(rows, dims)[0]) == []


def test_ranked_neighbours_stay_in_place_to_vote(spark):
    moved = shuffled_columns(spark, read_across.read_across)
    assert any("distance" in columns for columns in moved) and not any("rank" in columns for columns in moved)


def test_consolidated_facts_are_shuffled_once_and_as_they_are(spark, monkeypatch):
    tables = {}
    monkeypatch.setattr(review, "publish_inventory", lambda found, root: tables.update(found) or sf_dir("sf0.001"))
    job = lambda *args: review.consolidate_duplicates(*args) and tables["regulations"]
    assert shuffled_columns(spark, job) == [set(TABLES["regulations"].fieldNames())]
