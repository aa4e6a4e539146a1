"""The edit-distance join against comparing every pair, on made-up terms."""

import random

from chemledger.operators.extract import suggest_repairs
from chemledger.operators.spelling import within_two_edits


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_matches_comparing_every_pair(spark):
    rng = random.Random(7)
    names = ["", "a", "ab", "abc", "Σ≥", "skin sens. 1", "carc. 1b", "common start of a term " * 9]
    names += ["".join(rng.choice("abcΣ") for _ in range(rng.randrange(12))) for _ in range(150)]
    names += [f"shared beginning {''.join(rng.choice('xy') for _ in range(6))}" for _ in range(60)]
    texts = list(names[:4])
    for name in names * 2:
        text = list(name)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text) + 1)
            text[at:at + rng.randrange(2)] = rng.choice(["", "a", "Σ", "z"])
        texts.append("".join(text))
    got = within_two_edits(spark.createDataFrame([(t,) for t in [*texts, None]], "text string"),
                           spark.createDataFrame([(t,) for t in [*names, None]], "name string"))
    want = {(t, n, edits(t, n)) for t in set(texts) for n in set(names) if edits(t, n) <= 2}
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want) and len(want) > 500


def test_parts_of_texts_are_not_held_in_memory(spark):
    """A text has up to 75 parts; sorting out repeated ones filled the memory of a task."""
    texts, names = spark.createDataFrame([("aaaaaaaaa",), ("a",)], "text string"), spark.createDataFrame([("aaaaaaaa",), ("",)], "name string")
    near = within_two_edits(texts, names)
    assert sorted(map(tuple, near.collect())) == [("a", "", 1), ("aaaaaaaaa", "aaaaaaaa", 1)]
    plan = near._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "part#" in line]


def test_repairs_look_for_close_names_once(spark):
    tokens = spark.createDataFrame([(1, "pbt", "Carc 1A", None), (2, "pbt", "Carc 1A", None), (2, "pbt", "carc. 1b", None),
                                    (3, "pbt", None, None), (3, None, "Muta. 2x", None), (4, "pbt", "Heading", "Heading")],
                                   "row_ord long, column_name string, token string, qualifier string")
    names = spark.createDataFrame([(1, "Carc. 1A"), (2, "Carc. 1B"), (3, "CARC. 1A"), (4, "Muta. 2"), (5, None)], "id long, name string")
    found = suggest_repairs(tokens, names)
    assert {tuple(r) for r in found.collect()} == {
        ("pbt", "Carc 1A", 1, "Carc. 1A", 1, 2), ("pbt", "Carc 1A", 3, "CARC. 1A", 1, 2), (None, "Muta. 2x", 4, "Muta. 2", 1, 1)}
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line and "part#" in line]
    assert len(joins) == 1
