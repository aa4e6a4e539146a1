"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its hashed words and word beginnings. The model adds a weight for
each term and an interaction for each pair of terms (the product of their factor vectors), so
it can learn that two harmless words are toxic together. It is fitted on the driver from a
bounded sample of labelled documents; scoring reads every text in full.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 22
TELLING = 3.0  # standard errors between the classes from which a term is in the model
TELLING_PAIR = 6.0  # standard errors from the sum of both terms' effects from which a pair is in the model
PAIRED_FROM = 1 / 40  # share of the labelled documents from which on a term is paired
_EDGES = ".,;:!?\"'()[]{}*#|-"


def hashed_terms(text: str | None) -> np.ndarray:
    """Distinct hashes of the lower-cased words and of the first five letters of longer ones."""
    words = {w.strip(_EDGES) for w in set((text or "").lower().split())}
    words.discard("")
    terms = words | {f"{w[:5]}~" for w in words if len(w) > 5}
    mask = (1 << HASH_BITS) - 1
    return np.unique(np.fromiter((zlib.crc32(t.encode()) & mask for t in terms), np.uint32, len(terms)))


def _places(terms: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Positions in ``terms`` of the terms found; both ascend."""
    at = np.searchsorted(terms, found)
    inside = at < len(terms)
    at, found = at[inside], found[inside]
    return at[terms[at] == found]


@dataclass
class FactorizationMachine:
    """``bias + sum of weights + sum over pairs of factor products``, through a sigmoid."""

    terms: np.ndarray  # hashed terms in the model, ascending
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, found: np.ndarray) -> float:
        """Probability that a document with these hashed terms is toxic."""
        at = _places(self.terms, found)
        v = self.factors[at]
        pairs = 0.5 * ((v.sum(0) ** 2).sum() - (v ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -30, 30))))


def _telling_terms(docs: list[np.ndarray], labels: np.ndarray, least: float) -> np.ndarray:
    """All terms whose presence differs between the classes by at least so many standard errors."""
    with_, hits = np.zeros(1 << HASH_BITS, np.int32), np.zeros(1 << HASH_BITS, np.int32)
    for found, label in zip(docs, labels):
        with_[found] += 1
        hits[found] += int(label)
    share = labels.mean()
    terms = np.flatnonzero(with_)
    with_, hits = with_[terms], hits[terms]
    z = (hits - share * with_) / np.sqrt(with_ * share * (1 - share) + 1)
    return terms[np.abs(z) >= least].astype(np.uint32)


def _telling_pairs(docs: list[np.ndarray], labels: np.ndarray, least: float) -> np.ndarray:
    """All terms of pairs that are toxic more or less often than their terms' own effects add up to.

    Terms in less than ``PAIRED_FROM`` of the documents are not paired: few documents hold two of
    them, and the table of pairs stays small.
    """
    times = np.zeros(1 << HASH_BITS, np.int32)
    for found in docs:
        times[found] += 1
    terms = np.flatnonzero(times > PAIRED_FROM * len(docs)).astype(np.uint32)
    both, hits = np.zeros((2, len(terms), len(terms)), np.float32)
    for start in range(0, len(docs), 2048):  # documents at a time bound the memory
        held = np.zeros((min(2048, len(docs) - start), len(terms)), np.float32)
        for row, found in zip(held, docs[start:start + 2048]):
            row[_places(terms, found)] = 1
        both += held.T @ held
        toxic = held[labels[start:start + 2048] > 0]
        hits += toxic.T @ toxic
    share = labels.mean()
    rate = np.diag(hits) / np.diag(both)
    telling = np.zeros(len(terms), bool)
    for i in range(len(terms)):
        expected = np.clip(rate[i] + rate - share, 0, 1)
        z = (hits[i] - expected * both[i]) / np.sqrt(both[i] * share * (1 - share) + 1)
        # Two terms that mostly stand together are one finding, not a pair.
        apart = np.minimum(times[terms[i]], times[terms]) > 1.25 * both[i]
        telling[i] = (apart & (np.abs(z) >= least)).any()
    return terms[telling]


def _sums(at: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows of ``values`` by their place ``at``, for n places."""
    return np.stack([np.bincount(at, column, n) for column in values.T], 1)


def _fit_terms(docs: list[np.ndarray], labels: np.ndarray, terms: np.ndarray, n_factors: int, steps: int,
               seed: int) -> FactorizationMachine:
    """Fit weights and factors of the given terms by logistic loss with Adam."""
    bias = _bias(labels)
    x = [_places(terms, found) for found in docs]
    rng = np.random.default_rng(seed)
    p = [a.astype(np.float32) for a in (np.array([bias]), np.zeros(len(terms)),
                                        rng.normal(0, 0.02, (len(terms), n_factors)))]
    y_all = labels.astype(np.float32)
    m, s = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(docs), 1024)
        held, y = [x[row] for row in rows], y_all[rows]
        at, row = np.concatenate(held), np.repeat(np.arange(len(rows)), [len(h) for h in held])
        v = p[2][at]
        sums = _sums(row, v, len(rows))
        margin = p[0] + np.bincount(row, p[1][at] - 0.5 * (v ** 2).sum(1), len(rows)) + 0.5 * (sums ** 2).sum(1)
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) * (1 + 2 * y) / len(rows)  # toxic rows count triple
        by_term = np.bincount(at, error[row], len(terms))
        slopes = [np.array([error.sum()]), by_term + 1e-5 * p[1],
                  _sums(at, (error[:, None] * sums)[row], len(terms)) - by_term[:, None] * p[2] + 1e-3 * p[2]]
        for a, g, mean, square in zip(p, slopes, m, s):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            a -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return FactorizationMachine(terms, float(p[0][0]), p[1], p[2])


def _bias(labels: np.ndarray) -> float:
    """Log odds of the class share."""
    share = float((labels.sum() + 0.5) / (len(labels) + 1)) if len(labels) else 0.0
    return float(np.log(max(share, 1e-6) / (1 - min(share, 1 - 1e-6))))


def _loss(model: FactorizationMachine, docs: list[np.ndarray], labels: np.ndarray) -> float:
    scores = np.array([model.score(found) for found in docs])
    return float(-np.log(np.where(labels > 0, scores, 1 - scores) + 1e-6).mean())


def fit(docs: list[np.ndarray], labels: np.ndarray, telling: float = TELLING, n_factors: int = 4, steps: int = 800,
        seed: int = 0) -> FactorizationMachine:
    """Fit to hashed documents. With no rows or one class only, scores are the class share.

    The model has every term whose presence differs between the classes by ``telling`` standard
    errors or more, however many there are. Terms that only tell in pairs join them if that makes
    a model fitted to three quarters of the rows better on the last quarter; where texts repeat a
    lot, such pairs can be chance.
    """
    if not len(labels) or labels.min() == labels.max():
        return FactorizationMachine(np.zeros(0, np.uint32), _bias(labels), np.zeros(0), np.zeros((0, n_factors)))
    terms = _telling_terms(docs, labels, telling)
    wider = np.union1d(terms, _telling_pairs(docs, labels, TELLING_PAIR))
    if len(wider) > len(terms):
        tried = np.arange(len(docs)) % 4 == 3
        rest, last = ([d for d, t in zip(docs, tried) if t == part] for part in (False, True))
        narrow_loss, wide_loss = (_loss(_fit_terms(rest, labels[~tried], chosen, n_factors, steps, seed), last,
                                        labels[tried]) for chosen in (terms, wider))
        terms = wider if wide_loss < narrow_loss else terms
    return _fit_terms(docs, labels, terms, n_factors, steps, seed)


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_rows: int = 20_000,
          **settings) -> FactorizationMachine:
    """Fit from ``labels`` (doc_id, toxic) and the texts of ``docs``.

    ``usable`` says which label rows may be learned from. At most ``max_rows`` of them are
    used, chosen by a hash of the id; null labels are skipped and a null text is empty.
    """
    rows = labels.select("doc_id", F.col("toxic").cast("double").alias("_toxic")).dropna()
    rows = rows.filter(usable) if usable is not None else rows
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    @F.pandas_udf("binary")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: hashed_terms(t).tobytes())

    sample = (docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id")  # at most max_rows rows
              .select("doc_id", terms("text").alias("_terms"), "_toxic").toPandas()
              .sort_values("doc_id", kind="stable"))
    return fit([np.frombuffer(t, np.uint32) for t in sample["_terms"]], sample["_toxic"].to_numpy(float), **settings)


def toxicity(model: FactorizationMachine, text: Column) -> Column:
    """Score of a text column, 0 to 1; a null text scores like an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: model.score(hashed_terms(t)), na_action=None).astype(float)

    return score(text)
