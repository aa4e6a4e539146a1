"""The set-based merges against plain sequential models of the same rules, on random
small batches. Names and identifiers are made up for the tests."""

from __future__ import annotations

import random

import pytest

from chemledger.operators import ingest as G
from chemledger.operators import lists as L

LEVELS = ["gen_reg_id", "spec_reg_id", "subspec_reg_id", "special_cases_id"]
FACTS = ("id bigint, subs_id bigint, regulation_id bigint, gen_reg_id bigint, spec_reg_id bigint, "
         "subspec_reg_id bigint, special_cases_id bigint")


def _covers(e, r):
    return all(r[i] is None or r[i] == e[i] for i in range(4))


def sequential_links(stored, candidates):
    """Walk candidates in order; add one unless a stored or already added fact covers it."""
    kept, seen = [], [(s[1], s[2], s[3:]) for s in stored]
    for c in candidates:
        subs, reg, levels = c[0], c[1], c[2:]
        if any(s == subs and g == reg and _covers(lv, levels) for s, g, lv in seen):
            continue
        seen.append((subs, reg, levels))
        kept.append(c)
    return kept


def _level(rng):
    return rng.choice([None, None, 1, 2])


@pytest.mark.parametrize("seed", range(6))
def test_links_match_sequential_model(spark, seed):
    rng = random.Random(seed)
    stored = [(i + 1, rng.randint(1, 3), rng.randint(1, 3), *[_level(rng) for _ in LEVELS]) for i in range(25)]
    cands = [(rng.randint(1, 3), rng.randint(1, 3), *[_level(rng) for _ in LEVELS]) for _ in range(40)]
    stored_df = spark.createDataFrame(stored, FACTS)
    # Several candidates may share a list row (one per annotation source); the source name
    # breaks the tie, as in the batch order.
    keys = sorted((i // 3, f"src{2 - i % 3}", i) for i in range(len(cands)))
    cands = [cands[i] for _, _, i in keys]
    cand_df = spark.createDataFrame(
        [(o, 0, 0, src, *cands[j]) for j, (o, src, _) in enumerate(keys)],
        "ord bigint, pos int, term_pos int, source_name string, subs_id bigint, regulation_id bigint, "
        "gen_reg_id bigint, spec_reg_id bigint, subspec_reg_id bigint, special_cases_id bigint")
    got = G.merge_links(cand_df, stored_df, start_id=26).orderBy("id").collect()
    want = sequential_links(stored, cands)
    assert [(r["subs_id"], r["regulation_id"], *[r[c] for c in LEVELS]) for r in got] == want
    assert [r["id"] for r in got] == list(range(26, 26 + len(want)))


def test_tasks_do_not_grow_with_the_batch(spark, monkeypatch):
    covering, tasks = G.uncovered_facts, []
    monkeypatch.setattr(G, "uncovered_facts", lambda facts, order: (
        tasks.append(facts.rdd.getNumPartitions()), covering(facts, order))[1])
    cands = spark.range(40).selectExpr(
        "id AS ord", "0 AS pos", "0 AS term_pos", "'a' AS source_name", "id % 7 AS subs_id", "1L AS regulation_id",
        *[f"id % 2 AS {c}" for c in LEVELS])
    stored = spark.createDataFrame([(1, 0, 1, 0, None, None, None), (2, 3, 1, 1, 1, 1, 1)], FACTS)
    whole = sorted(map(tuple, G.merge_links(cands, stored, start_id=3).collect()))
    monkeypatch.setattr(G, "LINKS_PER_TASK", 4)
    assert sorted(map(tuple, G.merge_links(cands, stored, start_id=3).collect())) == whole and len(whole) == 13
    assert tasks[1] == 10


def test_a_task_sorts_few_links(spark, monkeypatch):
    tasks = []
    monkeypatch.setattr(G, "uncovered_facts", lambda facts, order: (
        tasks.append(facts.rdd.getNumPartitions()), facts.limit(0))[1])
    cands = spark.range(600_000).selectExpr(
        "id AS ord", "0 AS pos", "0 AS term_pos", "'a' AS source_name", "id AS subs_id", "1L AS regulation_id",
        *[f"1L AS {c}" for c in LEVELS])
    G.merge_links(cands, spark.createDataFrame([], FACTS), start_id=1)
    assert tasks == [3]


def test_names_meet_stored_names_once(spark):
    names = spark.createDataFrame([(1, "Alpha"), (2, "Beta"), (3, "Beta")], "ord bigint, preferred_name string")
    stored = spark.createDataFrame([(7, "Beta"), (5, "Beta")], "id bigint, preferred_name string")
    ids = G.assign_ids(names, stored)
    assert "Join" not in ids._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, ids.collect())) == [("Alpha", 8, True), ("Beta", 5, False)]


CAS = ["10-00-1", "20-00-2", "30-00-3", "40-00-4", "50-00-5"]
NAMES = ["Alpha", "Beta", "Gamma", None]


def sequential_identifiers(stored_subs, stored_ids, rows):
    """The resolution rule written row by row: a valid identifier is known, or new and decided
    by its first named row; other rows resolve by name. Names get ids as they are looked up."""
    names = dict(stored_subs)
    known = dict(stored_ids)
    named = {ident for _, _, name, ident in rows if name is not None}
    next_chem = max((c for c, _ in stored_ids.values()), default=0) + 1
    chems, subs_of = {}, {}
    for _, _, name, ident in sorted(rows):
        if ident in CAS:
            if ident in known or ident not in named:
                continue
            if ident not in chems:
                chems[ident] = next_chem
                next_chem += 1
            if name is None or ident in subs_of:
                continue
            subs_of[ident] = names.setdefault(name, max(names.values(), default=0) + 1)
        elif name is not None:
            names.setdefault(name, max(names.values(), default=0) + 1)
    new = {ident: (chem, subs_of[ident]) for ident, chem in chems.items()}
    out = {}
    for ord_, pos, name, ident in sorted(rows):
        if ident in CAS:
            chem, subs = known.get(ident) or new.get(ident, (None, None))
            out[(ord_, pos)] = (subs, chem)
        else:
            out[(ord_, pos)] = (names.get(name), None)
    return out


@pytest.mark.parametrize("seed", range(5))
def test_identifiers_match_sequential_model(spark, seed):
    rng = random.Random(100 + seed)
    stored_subs = {"Alpha": 1}
    stored_ids = {"10-00-1": (1, 1)}
    rows = []
    for o in range(1, 31):
        cell = rng.choice(CAS + ["n/a", None, CAS[0] + " / " + CAS[1]])
        rows.append((o, rng.choice(NAMES), cell))
    lst = spark.createDataFrame([(o, None, n, c, None) for o, n, c in rows],
                                "ord bigint, class_name string, preferred_name string, cas_number string, smiles string")
    substance = spark.createDataFrame([(1, None, "Alpha", None)],
                                      "id bigint, class_name string, preferred_name string, mol_formula string")
    chem_id = spark.createDataFrame([(1, "10-00-1", 1, 1)], "id bigint, name string, chem_type_id bigint, subs_id bigint")
    exploded = L.explode_identifier_list(lst)
    got_rows, _, _ = G.merge_identifiers(exploded, substance, chem_id)
    got = {(r["ord"], r["pos"]): (r["subs_id"], r["chem_id"]) for r in got_rows.collect()}
    flat = [(r["ord"], r["pos"], r["preferred_name"], r["identifier"]) for r in exploded.collect()]
    assert got == sequential_identifiers(stored_subs, stored_ids, flat)
