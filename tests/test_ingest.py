"""Merge rules on small hand-made inventories, and ingest properties on the test tables.

All names, identifiers and sources below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from chemledger.operators import ingest as G
from chemledger.operators import lists as L
from chemledger.operators.dimensions import Dimensions
from chemledger.plans import ingest as P
from chemledger.sources.tables import load
from conftest import rows_of, sf_dir

SUBSTANCE = "id bigint, class_name string, preferred_name string, mol_formula string"
LIST = "ord bigint, class_name string, preferred_name string, cas_number string, smiles string"


def test_entity_resolution(spark):
    substance = spark.createDataFrame([(1, None, "Benzidine", None)], SUBSTANCE)
    chem_id = spark.createDataFrame([(1, "92-87-5", 1, 1)], "id bigint, name string, chem_type_id bigint, subs_id bigint")
    lst = spark.createDataFrame([
        (1, None, "Other name", "92-87-5", None), (2, None, "o-Toluidine", "95-53-4", None),
        (3, None, "Alias", "95-53-4", None), (4, None, "o-Toluidine", "95-80-7", None),
        (5, None, "Alias", "n/a", None), (6, None, None, "95-53-4", None), (7, None, None, "11-22-3", None)], LIST)
    ids = G.assign_ids(lst, substance)
    assert rows_of(ids) == [("Alias", 4, True), ("Other name", 2, True), ("o-Toluidine", 3, True)]
    rows, new, names = G.merge_identifiers(L.explode_identifier_list(lst), substance, chem_id)
    got = {r["ord"]: (r["subs_id"], r["chem_id"]) for r in rows.collect()}
    # "Other name" is never looked up, because its identifier is known; an unnamed new identifier stays open.
    assert got == {1: (1, 1), 2: (2, 2), 3: (2, 2), 4: (2, 3), 5: (3, None), 6: (2, 2), 7: (None, None)}
    assert rows_of(new) == [(2, "95-53-4", 2), (3, "95-80-7", 2)]
    assert rows_of(names) == [("Alias", 3, True), ("o-Toluidine", 2, True)]


def test_covering_is_one_way(spark):
    facts = spark.createDataFrame(
        [(1, 5, 9, 2, None, None, 2), (2, 5, 9, 2, None, None, None), (3, 5, 9, None, None, None, None),
         (4, 5, 9, 3, None, None, None), (5, 6, 9, 2, None, None, None), (6, 5, 9, 2, 1, None, None)],
        "id bigint, subs_id bigint, regulation_id bigint, gen_reg_id bigint, spec_reg_id bigint, "
        "subspec_reg_id bigint, special_cases_id bigint")
    kept = sorted(r["id"] for r in G.uncovered_facts(facts, F.col("id")).collect())
    # 2 and 3 are covered by 1; 4 has another general level; 5 another substance; 6 adds a level.
    assert kept == [1, 4, 5, 6]
    again = G.uncovered_facts(facts.filter(F.col("id").isin(kept)), F.col("id"))
    assert sorted(r["id"] for r in again.collect()) == kept


def test_source_resolution(spark):
    dims = spark.createDataFrame(
        [("general_regulation", 1, "reach"), ("general_regulation", 2, "clp"),
         ("specific_regulation", 1, "svhc"), ("specific_regulation", 2, "annex_vi"),
         ("special_cases_regulation", 1, "registration_dossier"), ("special_cases_regulation", 2, "notification")],
        "dimension string, id bigint, name string")
    src = spark.createDataFrame([("CLP Notification",), ("REACH Registration",), ("REACH Annex VI",), ("SVHC",),
                                 ("EPA Genetox",), ("REACH Annex XIV",), ("clp",), (None,)], "source_name string")
    resolved, new = G.resolve_sources(src, Dimensions(dims))
    got = {r["source_name"]: (r["gen_reg_id"], r["spec_reg_id"], r["subspec_reg_id"], r["special_cases_id"])
           for r in resolved.collect()}
    assert got == {
        "CLP Notification": (2, None, None, 2), "REACH Registration": (1, None, None, 1),
        "REACH Annex VI": (1, 2, None, None), "SVHC": (None, 1, None, None), "EPA Genetox": (3, None, None, None),
        "REACH Annex XIV": (1, 3, None, None), "clp": (2, None, None, None)}
    assert rows_of(new) == [("general", 3, "epa genetox"), ("specific", 3, "annex_xiv")]


def test_resolving_sources_ends_in_few_joins(spark):
    """Each join and sort of a task holds memory of its own, so long chains of them take much for few rows."""
    dims = spark.createDataFrame([("general_regulation", 1, "clp"), ("specific_regulation", 1, "annex_vi")],
                                 "dimension string, id bigint, name string")
    sources = spark.createDataFrame([("CLP annex VI",), ("clp",), ("New act",)], "source_name string")
    resolved, _ = G.resolve_sources(sources, Dimensions(dims))
    assert rows_of(resolved) == [("CLP annex VI", 1, 1, None, None), ("New act", 2, None, None, None), ("clp", 1, None, None, None)]
    plan = resolved._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") <= 3


def test_ingest_twice_adds_nothing(spark):
    folder = sf_dir("sf0.001")
    first = P.ingest(spark, folder)
    tables = ["substance", "chem_id", "substance_structure", "regulations", "regulation_dimension",
              "endpoint_annotation"]
    second = P.ingest(spark, folder, base={t: load(spark, first, t) for t in tables})
    for t in ["substance", "chem_id", "substance_structure", "regulations", "regulation_dimension"]:
        assert load(spark, first, t).count() == load(spark, second, t).count(), t
    before = load(spark, folder, "regulations").count()
    assert load(spark, first, "regulations").count() > before
    ids = load(spark, first, "regulations").select("id")
    assert ids.distinct().count() == ids.count()


def test_rollback_restores_marks(spark):
    folder = sf_dir("sf0.001")
    marks = {r["table_name"]: r["max_id"] for r in P.high_water_marks(spark, folder).collect()}
    merged = P.ingest(spark, folder)
    for t in ["substance", "chem_id", "regulations"]:
        rolled = G.rollback(load(spark, merged, t), marks[t])
        assert rows_of(rolled) == rows_of(load(spark, folder, t))


def test_increments_chain_and_reject_a_stopped_merge(spark):
    import os

    import pytest

    from chemledger.sources.snapshots import BASE_FILE
    folder = sf_dir("sf0.001")
    first = P.ingest(spark, folder)
    # The increment holds only new rows; reading through it gives stored plus new.
    own = spark.read.parquet(first + "/regulations.parquet").count()
    assert load(spark, first, "regulations").count() == load(spark, folder, "regulations").count() + own
    # A second merge on top of the first adds nothing.
    second = P.ingest(spark, first)
    for t in ["substance", "chem_id", "regulations", "regulation_dimension"]:
        assert load(spark, second, t).count() == load(spark, first, t).count(), t
    # A merge stopped before its marker is rejected by readers.
    stopped = os.path.join(os.path.dirname(first), "stopped")
    os.makedirs(stopped)
    with open(os.path.join(stopped, BASE_FILE), "w", encoding="utf-8") as fh:
        fh.write(folder)
    with pytest.raises(FileNotFoundError):
        load(spark, stopped, "substance")
