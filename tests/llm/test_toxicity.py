"""The words below are made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from chemledger.llm.toxicity import FactorizationMachine, fit, hashed_terms, toxicity, train
from helpers import odd_documents, sentence


def made_up(rng, n):
    rows = []
    for i in range(n):
        # "zork" is an insult on its own; "grum" only beside the group name "bels".
        marks = rng.choice([[], [], ["grum"], ["bels"], ["grum", "bels"], ["zork"]])
        words = sentence(rng, 40).split() + marks
        rng.shuffle(words)
        rows.append((i, " ".join(words), int("zork" in marks or len(marks) == 2)))
    return rows


def test_learns_pairs_of_terms_on_held_out_rows():
    rows = made_up(random.Random(1), 3000)
    model = fit([hashed_terms(t) for _, t, _ in rows[:2000]], np.array([float(y) for *_, y in rows[:2000]]))
    right = [(model.score(hashed_terms(t)) >= 0.5) == bool(y) for _, t, y in rows[2000:]]
    assert np.mean(right) > 0.97


def test_learns_pairs_whose_terms_tell_nothing_alone():
    rng = random.Random(4)
    rows = []
    for _ in range(6000):  # toxic with exactly one of the two made-up words
        marks = [w for w in ("grum", "bels") if rng.random() < 0.5]
        rows.append((hashed_terms(" ".join([sentence(rng, 40), *marks])), float(len(marks) == 1)))
    docs, labels = [r[0] for r in rows], np.array([r[1] for r in rows])
    model = fit(docs[:4000], labels[:4000])
    assert np.mean([(model.score(d) >= 0.5) == bool(y) for d, y in zip(docs[4000:], labels[4000:])]) > 0.95


def test_score_adds_up_every_pair():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(np.arange(9, dtype=np.uint32), 0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    found = np.array([1, 2, 5, 8, 70], np.uint32)  # the last one isn't in the model
    at = found[:-1]
    margin = 0.3 + sum(model.weights[i] for i in at) + sum(
        model.factors[i] @ model.factors[j] for i in at for j in at if i < j)
    assert abs(model.score(found) - 1 / (1 + np.exp(-margin))) < 1e-9


def test_learns_a_wide_vocabulary():
    rng = random.Random(3)
    rows = [(f"{sentence(rng, 30)} insult{rng.randrange(500)}x" if i % 4 == 0 else sentence(rng, 31), float(i % 4 == 0))
            for i in range(40_000)]
    docs, labels = [hashed_terms(t) for t, _ in rows], np.array([y for _, y in rows])
    # Word beginnings would give the made-up insults away.
    docs = [found[found != hashed_terms("insul~")[0]] for found in docs]
    model = fit(docs[:20_000], labels[:20_000])
    right = [(model.score(found) >= 0.5) == bool(y) for found, y in zip(docs[20_000:], labels[20_000:])]
    assert np.mean(right) > 0.97


def test_scores_of_odd_documents(spark):
    rows = made_up(random.Random(2), 500)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = train(docs, labels, usable=F.col("doc_id") % 4 != 2, max_rows=300)
    odd = odd_documents(spark)
    scores = [r[0] for r in odd.select(toxicity(model, F.col("text"))).collect()]
    assert len(scores) == odd.count() and all(0 <= s <= 1 for s in scores)
    nobody = train(docs, labels.limit(0))
    assert nobody.score(hashed_terms("any")) < 0.5
