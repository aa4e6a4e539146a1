"""Curator reports against SQL and against sequential models over the same tables."""

import os
import re
import shutil

import pytest

from chemledger.operators.components import connected_components as components
from chemledger.plans import classify, review
from chemledger.sources.tables import load
from conftest import duck, duck_rows, odd_dir, rows_of, sf_dir


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return odd_dir() if request.param == "odd" else sf_dir(request.param)


def test_dangling_keys(spark, folder):
    assert rows_of(review.dangling_keys(spark, folder)) == duck_rows(duck(folder), review.DANGLING_KEYS_SQL)


def test_registry_conflicts(spark, folder):
    con = duck(folder)
    stored = {(i, e): v for i, e, v in con.sql(classify.CLASSIFY_ENDPOINTS_SQL).fetchall()}
    owners = con.sql("SELECT DISTINCT name, subs_id FROM chem_id").fetchall()
    said = {}
    for synonym, endpoint, verdict in con.sql(classify.REGISTRY_VERDICTS_SQL).fetchall():
        if verdict in ("YES", "Pending"):
            said.setdefault(synonym, []).append((endpoint, verdict))
    want = [(i, n, e, v, stored[i, e]) for n, i in owners for e, v in said.get(n, [])
            if stored.get((i, e), v) != v]
    assert rows_of(review.registry_conflicts(spark, folder)) == sorted(want, key=repr)


def test_duplicate_substances(spark, folder):
    con = duck(folder)
    rows = con.sql("SELECT 's', subs_id, name FROM chem_id").fetchall() + con.sql(
        "SELECT 'r', subsid, synonym FROM registry_annotation WHERE synonym_type LIKE '%CAS%'").fetchall()
    up = {}

    def root(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    for kind, owner, text in rows:
        if text and re.fullmatch(r"[0-9]{1,7}-[0-9]{2}-[0-9]", text.strip(" ")):
            up[root((kind, owner))] = root(("c", text.strip(" ")))
    groups = {}
    for kind, owner in [x for x in up if x[0] == "s"]:
        groups.setdefault(root((kind, owner)), []).append(owner)
    want = [(i, min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g]
    assert rows_of(review.duplicate_substances(spark, folder)) == sorted(want, key=repr)


def test_substances_with_one_cas_number_add_no_links(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(review, "connected_components", lambda edges: asked.append(edges) or components(edges))
    review.duplicate_substances(spark, sf_dir("sf0.001"))
    numbers = """SELECT 's' AS kind, subs_id AS owner, trim(name) AS cas FROM chem_id UNION
        SELECT 'r', subsid, trim(synonym) FROM registry_annotation WHERE synonym_type LIKE '%CAS%'"""
    more = duck(sf_dir("sf0.001")).sql(f"""SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM ({numbers})
        WHERE regexp_full_match(cas, '[0-9]{{1,7}}-[0-9]{{2}}-[0-9]') GROUP BY kind, owner)""").fetchall()[0][0]
    assert asked[0].distinct().count() <= more


def test_consolidate_duplicates(spark, tmp_path):
    source, folder = odd_dir(), str(tmp_path / "copy")
    into = {r["subs_id"]: r["group_id"] for r in review.duplicate_substances(spark, source).collect()}
    levels = ["gen_reg_id", "spec_reg_id", "subspec_reg_id", "special_cases_id"]
    kept, want = {}, []
    for r in sorted((r.asDict() for r in load(spark, source, "regulations").collect()), key=lambda r: r["id"]):
        r["subs_id"] = into.get(r["subs_id"], r["subs_id"])
        earlier = kept.setdefault((r["subs_id"], r["regulation_id"]), [])
        if not any(all(r[c] in (None, e[c]) for c in levels) for e in earlier):
            earlier.append(r)
            want.append(tuple(r.values()))
    got = review.consolidate_duplicates(spark, source, out_root=folder)
    assert rows_of(got) == sorted(want, key=repr)

    snapshot = os.path.dirname(os.path.dirname(got.inputFiles()[0].removeprefix("file://")))
    gone = {i for i, g in into.items() if i != g}
    for table in ("chem_id", "substance_structure", "endpoint_annotation", "regulations"):
        assert not gone & {r["subs_id"] for r in load(spark, snapshot, table).select("subs_id").collect()}
    assert gone and not gone & {r["id"] for r in load(spark, snapshot, "substance").collect()}
    assert {tuple(r) for r in spark.read.parquet(f"{snapshot}/merged_substance.parquet").collect()} == {(i, into[i]) for i in gone}
    shutil.copy(f"{source}/registry_annotation.parquet", snapshot)
    assert rows_of(review.consolidate_duplicates(spark, snapshot)) == rows_of(got)
