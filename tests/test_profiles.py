"""The cleaning rules of the regulation sheet and what is made of its tokens, against plain
Python over the same tables. Cells and rules written here are made up for the test."""

from __future__ import annotations

from collections import defaultdict

import pytest

from chemledger.operators import extract as X
from chemledger.operators.profiles import tokenize_cells
from chemledger.operators.vocabulary import associated_terms
from chemledger.plans import extract
from conftest import odd_dir, sf_dir
from test_spelling import edits

COLUMN = "eu_subreg_clp_harmonized_cl_"
EXAMPLES = [
    ("eu_subreg_reach_subeval_annexiii", "- (Suspected carcinogen#Suspected mutagen#)", ["Suspected carcinogen", "Suspected mutagen"]),
    ("eu_subreg_reach_svhc_cl_definitive", "2. - Carcinogenic (Article 57a)", ["Carcinogenic (Article 57a)"]),
    ("eu_subreg_reach_svhc_auth_approved", "- No revelant authorisation found", ["No relevant authorisation"]),
    ("eu_subreg_clp_preliminary_harmonised_cl", "Entry 5 as Carc. 2", ["Entry 5", "Carc. 2"]),
    (COLUMN + "hazard_class", "\t-AcuteTox.4/ STOTRE2 \r\n\n 50-00-0", ["Acute Tox. 4", "STOT RE 2", "50-00-0"]),
    (COLUMN + "hazard", "350. May cause cancer.", ["H350: May cause cancer"]),
    (COLUMN + "notes", "NOTE A*:", ["Note A"]),
    ("eu_subreg_wfd_env_quality", "AA-EQS : 0,3", ["AA-EQS: 0.3"]),
    ("eu_label_clp_harmonized_cl_hazard", "332: Harmful if inhalated", ["H332: Harmful if inhaled"]),
    ("gr_subclass_com_ord_restrict_subs_articles", "1. Article menas a product.", ["Article means a product"]),
    ("a_column_without_rules", "-(First#Second :), • Third :", ["First", "Second", "Third"]),
]


@pytest.mark.parametrize("column,cell,tokens", EXAMPLES, ids=[e[0] for e in EXAMPLES])
def test_stored_rules(spark, column, cell, tokens):
    rules = spark.read.parquet(f"{sf_dir('sf0.001')}/sheet_rule.parquet")
    cells = spark.createDataFrame([(1, column, cell)], "row_ord long, column_name string, cell string")
    assert [r["token"] for r in tokenize_cells(cells, rules).orderBy("pos").collect()] == tokens


def test_own_rules_apply_in_order(spark):
    rules = spark.createDataFrame([("a", 2, "replace", "xx", "y"), ("a", 1, "replace", "[", "x"), ("a", 3, "qualifier", "y", None),
                                   ("a", 3, "qualifier", "y", None)], "column_name string, step long, action string, find string, put string")
    cells = spark.createDataFrame([(1, "a", "x[\nx"), (1, "b", " x, y "), (2, "a", " \n"), (3, "a", None)],
                                  "row_ord long, column_name string, cell string")
    rows = [tuple(r) for r in tokenize_cells(cells, rules).orderBy("column_name", "pos").collect()]
    assert rows == [(1, "a", 0, 0, "y", "y"), (1, "a", 1, 1, "x", None), (1, "b", 0, 0, "x, y", None)]
    with pytest.raises(Exception, match="unknown cleaning action"):
        tokenize_cells(cells, rules.limit(0).unionByName(spark.createDataFrame([("a", 1, "shout", "x", None)], rules.schema))).collect()


def sheet_tokens(spark, folder):
    """``(row, column, token, is_heading)`` in cell order."""
    read = lambda name: [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
    rules = defaultdict(set)
    for r in read("sheet_rule"):
        rules[r["column_name"]].add((r["step"], r["action"], r["find"], r["put"] or ""))
    for row in read("regulation_sheet"):
        for column, cell in row.items():
            if column in ("row_ord", "class_name", "preferred_name") or cell in (None, "nan"):
                continue
            own = sorted(rules.get(column) or rules["*"])
            for line in cell.replace("\r", "").split("\n"):
                pieces = [line.strip()]
                for _, action, find, put in own:
                    if action == "replace":
                        pieces = [p.replace(find, put) for p in pieces]
                    elif action == "split":
                        pieces = [q for p in pieces for q in p.split(find)]
                    elif action != "qualifier":
                        pieces = [getattr(p.strip(), "strip" if action == "strip" else "lstrip")(find) for p in pieces]
                for p in filter(None, (p.strip() for p in pieces)):
                    yield row["row_ord"], column, p, any(a == "qualifier" and f in p for _, a, f, _ in own)


@pytest.mark.parametrize("folder", [sf_dir("sf0.001"), odd_dir()])
def test_tokens_repairs_and_unrecorded_facts(spark, folder):
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    tokens = list(sheet_tokens(spark, folder))
    got = extract.tag_qualifiers(spark, folder).collect()
    assert sorted((r["row_ord"], r["column_name"], r["token"], r["qualifier"] is not None) for r in got) == sorted(tokens)

    names = {r["id"]: r["name"] for r in read("regulation_dimension") if r["dimension"] == "regulation_names"}
    cells = defaultdict(set)
    for row, column, token, heading in tokens:
        if not heading and token.lower() not in {n.lower() for n in names.values()}:
            cells[column, token].add(row)
    near = {t: {i: edits(t.lower(), n.lower()) for i, n in names.items() if abs(len(t) - len(n)) < 3} for _, t in cells}
    want = {(c, t, i, names[i], d, len(rows)) for (c, t), rows in cells.items()
            for i, d in near[t].items() if d <= 2 and d == min(near[t].values())}
    assert {tuple(r) for r in extract.suggest_term_repairs(spark, folder).collect()} == want and want

    levels = ["gen_reg_id", "spec_reg_id", "subspec_reg_id", "special_cases_id"]
    paths = {r["column_name"]: [r[c] for c in levels] for r in read("sheet_column")}
    holders, stored = defaultdict(set), defaultdict(list)
    for r in read("chem_id"):
        holders[r["name"], r["chem_type_id"]].add(r["subs_id"])
    for r in read("regulations"):
        stored[r["subs_id"], r["regulation_id"]].append([r[c] for c in levels])
    want = set()
    for f in extract.extract_regulation_facts(spark, folder).collect():
        assert [f[c] for c in levels] == paths[f["column_name"]]
        for s in holders.get((f["chem_id_name"], f["chem_type_id"]), {None}) if f["chem_id_name"] else ():
            if not any(all(a in (None, b) for a, b in zip(paths[f["column_name"]], x)) for x in stored.get((s, f["regulation_id"]), [])):
                want.add((s, f["chem_id_name"], f["chem_type_id"], f["column_name"], f["regulation_id"], f["term"]))
    got = [tuple(r) for r in extract.unrecorded_sheet_facts(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want) and want


def test_identifiers_are_carried_through_a_cell(spark):
    cells = spark.createDataFrame([(1, COLUMN + "hazard_class", "Carc. 2\n50-00-0\nMuta. 2\n200-001-8\nRepr. 2")],
                                  "row_ord long, column_name string, cell string")
    rules = spark.read.parquet(f"{sf_dir('sf0.001')}/sheet_rule.parquet")
    rows = X.carry_context(tokenize_cells(cells, rules)).orderBy("pos").collect()
    assert [(r["cas"], r["ec"]) for r in rows] == [(None, None), *[("50-00-0", None)] * 2, *[("50-00-0", "200-001-8")] * 2]


def test_noise_terms_are_not_associated(spark):
    rows = [(g, t) for g in "abc" for t in ["noted"] * 40 + ["seen once"] + [f"real {g}"] * 12] + [("a", "elsewhere too")] * 30
    rows += [("b", "elsewhere too")] * 5 + [("a", None), (None, "x")]
    got = associated_terms(spark.createDataFrame(rows, "grp string, term string"), "grp").collect()
    assert {(r["grp"], r["term"]) for r in got} == {("a", "real a"), ("b", "real b"), ("c", "real c"), ("a", "elsewhere too")}
