"""The verdict rule and the upsert on small made-up inventories."""

from __future__ import annotations

import pytest

from chemledger.operators import verdicts as V

DIMS = [
    ("general_regulation", 1, "reach"), ("general_regulation", 2, "clp"),
    ("specific_regulation", 1, "svhc"),
    ("special_cases_regulation", 1, "registration_dossier"), ("special_cases_regulation", 2, "notification"),
    ("additional_information_regulation", 1, "Submitted SVHC intentions"),
    ("regulation_names", 1, "PBT Substance"), ("regulation_names", 2, "Not PBT"), ("regulation_names", 3, "Skin Sens. 1"),
]
TERMS = [("PBT", "PBT Substance"), ("PBT", "Not PBT"), ("Sensitiser", "Skin Sens. 1"), ("PBT", "PBT Substance")]
FACTS = ("id bigint, subs_id bigint, reg_country_id bigint, reg_type_id bigint, gen_reg_id bigint, "
         "spec_reg_id bigint, subspec_reg_id bigint, special_cases_id bigint, additional_information_id bigint, "
         "chem_id_name string, chem_type_id bigint, regulation_id bigint")


def _fact(i, subs, term, gen=None, spec=None, special=None, qual=None):
    return (i, subs, 1, None, gen, spec, None, special, qual, None, None, term)


CASES = [
    ("no evidence", [], "No information"),
    ("reach only", [_fact(1, 1, 1, gen=1)], "No information"),
    ("clp confirmed", [_fact(1, 1, 1, gen=2)], "YES"),
    ("clp notification", [_fact(1, 1, 1, gen=2, special=2)], "Pending"),
    ("both clp rows", [_fact(1, 1, 1, gen=2), _fact(2, 1, 1, gen=2, special=2)], "YES"),
    ("draft heading", [_fact(1, 1, 1, spec=1, qual=1)], "Pending"),
    ("negative term wins", [_fact(1, 1, 1, gen=2), _fact(2, 1, 2, gen=1)], "NO"),
    ("repeated facts", [_fact(1, 1, 1, gen=2, special=1), _fact(2, 1, 1, gen=2, special=1)], "Pending"),
]


@pytest.mark.parametrize("name,facts,verdict", CASES, ids=[c[0] for c in CASES])
def test_verdict_rule(spark, name, facts, verdict):
    substance = spark.createDataFrame([(1,), (2,)], "id bigint")
    regs = spark.createDataFrame(facts, FACTS)
    dims = spark.createDataFrame(DIMS, "dimension string, id bigint, name string")
    terms = spark.createDataFrame(TERMS, "endpoint string, term string")
    got = {(r["subs_id"], r["endpoint"]): r["verdict"]
           for r in V.classify_endpoints(substance, regs, dims, terms).collect()}
    assert got[(1, "PBT")] == verdict
    assert got[(2, "PBT")] == "No information" and got[(1, "Sensitiser")] == "No information"
    totals = {(r["endpoint"], r["verdict"]): r["substances"]
              for r in V.verdict_totals(substance, regs, dims, terms).collect()}
    assert sum(v for (e, _), v in totals.items() if e == "PBT") == 2
    assert len(totals) == 8


def test_upsert_keeps_yes_and_overwrites_the_rest(spark):
    stored = spark.createDataFrame(
        [(1, 10, "YES", "Pending", None, "NO"), (2, 11, "Pending", "YES", "NO", None), (3, 12, "NO", None, None, None)],
        "id bigint, subs_id bigint, cmr string, pbt string, vpvb string, endocrine_disruptor string")
    batch = spark.createDataFrame(
        [(10, "NO", "No information", "YES", "Pending"), (11, "No information", "NO", "Pending", "YES"),
         (13, "YES", "NO", "Pending", "No information")],
        "subs_id bigint, cmr string, pbt string, vpvb string, endocrine_disruptor string")
    merged = {r["id"]: tuple(r)[1:] for r in V.merge_verdicts(stored, batch, start_id=4).collect()}
    assert merged == {
        1: (10, "YES", "No information", "YES", "Pending"),
        2: (11, "No information", "YES", "Pending", "YES"),
        3: (12, "NO", None, None, None),
        4: (13, "YES", "NO", "Pending", "No information"),
    }
    again = {r["id"]: tuple(r)[1:] for r in V.merge_verdicts(
        spark.createDataFrame([(k, *v) for k, v in merged.items()], stored.schema), batch, start_id=5).collect()}
    assert again == merged
