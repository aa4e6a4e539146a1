"""The substring join against testing every pair, on made-up names."""

import random

from chemledger.operators import ingest as G
from chemledger.operators.dimensions import regulation_levels
from chemledger.operators.substrings import contained_names
from chemledger.sources.tables import Inventory
from conftest import rows_of, sf_dir


def test_matches_testing_every_pair(spark):
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("ab ≥") for _ in range(n))
    texts = [word(rng.randrange(30)) for _ in range(200)] + ["reach annex vi", "clp"] + ["common words " + word(3) for _ in range(90)]
    names = ["", "a", "≥", "ab", "clp", "annex", "common words", "absent name"] + [word(rng.randrange(9)) for _ in range(200)]
    got = contained_names(spark.createDataFrame([(t,) for t in [*texts, None]], "text string"),
                          spark.createDataFrame([(n,) for n in [*names, None]], "name string"))
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == {(t, n) for t in set(texts) for n in set(names) if n in t} and len(rows) == len(set(rows))


def test_sources_match_alike_for_short_and_long_name_tables(spark, monkeypatch):
    inv = Inventory(spark, sf_dir("sf0.001"))
    match = lambda: rows_of(G.match_sources(inv.registry_annotation, regulation_levels(inv.regulation_dimension)))
    short = match()
    monkeypatch.setattr(G, "MANY_NAMES", 1)
    assert match() == short and short
