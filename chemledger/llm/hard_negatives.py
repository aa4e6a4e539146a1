"""Hard negatives for contrastive training: rows of another label that score close to a positive.

For every anchor the best rows of its own label are its positives. The negatives of a positive
are the best rows of other labels whose score lies in a given part of the positive's score, so
they are hard but not likely to be unlabelled positives.

Few pairs are scored exactly. A vector is cut into segments of components, and the mean and
deviation of each are kept. On a segment of length n the inner product of two vectors lies within
``n * (mean * mean' ± deviation * deviation')``. Pairs whose bounds miss every range still open
are dropped with one segment per vector; those left are tried with ever more segments, each
half as long, and only the rest is scored.

Anchors and rows are dealt into blocks, and one task compares one block of each. Positives are
only looked for among rows of the anchor's label.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemledger.llm.staging import stage

_NONE, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_PAIRS = 1 << 20  # pairs held at once
_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Means and deviations of every vector's segments, from one segment per vector down to
    segments of four components. Both are scaled by the root of the segment's length, so that
    products of two summaries need no further factor."""
    levels, n, width = [], 1, vectors.shape[1]
    while n == 1 or width // n >= 4:
        edges = np.linspace(0, width, n + 1).astype(int)
        length = np.diff(edges)
        mean = np.add.reduceat(vectors, edges[:-1], axis=1) / length
        away = vectors - np.repeat(mean, length, axis=1)
        levels.append((mean * np.sqrt(length), np.sqrt(np.add.reduceat(away * away, edges[:-1], axis=1))))
        n *= 2
    return levels


def products(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of ``x[a]`` and ``y[b]``; all of them at once where most are wanted."""
    if 8 * len(a) > len(x) * len(y):
        return (x @ y.T)[a, b]
    return np.einsum("ij,ij->i", x[a], y[b])


class Ranges:
    """Per anchor and range of scores, the k best (score, id) so far, ties to the smaller id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high = low, high
        self.scores = np.full((*low.shape, k), _NONE)
        self.ids = np.full((*low.shape, k), _MOST)

    def may_take(self, anchor: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Whether a score between ``least`` and ``most`` could still enter a range of the anchor."""
        floor = np.maximum(self.low, self.scores[:, :, -1])
        takes = np.zeros(len(anchor), bool)
        for r in range(self.low.shape[1]):
            takes |= (most >= floor[anchor, r]) & (least <= self.high[anchor, r])
        return takes

    def add(self, anchor: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.ids.shape[2]
        for r in range(self.low.shape[1]):
            floor = np.maximum(self.low[:, r], self.scores[:, r, -1])
            fits = (scores >= floor[anchor]) & (scores <= self.high[anchor, r])
            who = np.unique(anchor[fits])
            a = np.concatenate([anchor[fits], np.repeat(who, k)])
            s = np.concatenate([scores[fits], self.scores[who, r].ravel()])
            i = np.concatenate([ids[fits], self.ids[who, r].ravel()])
            order = np.lexsort((i, ~s, a))  # ~ reverses the order without overflow
            a, s, i = a[order], s[order], i[order]
            place = np.arange(len(a)) - np.searchsorted(a, a)
            best = place < k
            self.scores[a[best], r, place[best]], self.ids[a[best], r, place[best]] = s[best], i[best]


def search(anchors: np.ndarray, anchor_ids: np.ndarray, anchor_labels: np.ndarray, rows: np.ndarray,
           ids: np.ndarray, labels: np.ndarray, same_label: bool, ranges: Ranges) -> None:
    """Fill the ranges with the best of ``rows``, never an anchor's own id. Vectors of whole numbers."""
    ours, theirs = summaries(anchors), summaries(rows)
    step = max(1, _PAIRS // len(anchors))
    for first in range(0, len(rows), step):
        part = slice(first, first + step)
        a, b = np.nonzero(((anchor_labels[:, None] == labels[part]) == same_label) & (anchor_ids[:, None] != ids[part]))
        for (mean, spread), (mean2, spread2) in zip(ours, theirs):
            middle, reach = products(mean, mean2[part], a, b), products(spread, spread2[part], a, b)
            reach += 1e-9 * (np.abs(middle) + reach) + 1e-3  # rounding
            keep = ranges.may_take(a, middle - reach, middle + reach)
            a, b = a[keep], b[keep]
        for at in np.split(np.arange(len(a)), range(_PAIRS // 8, len(a), _PAIRS // 8)):
            ranges.add(a[at], np.einsum("ij,ij->i", anchors[a[at]], rows[part][b[at]]), ids[part][b[at]])


def _matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _dealt(n: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")


def _every(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90, block: int = 16384) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and an array of whole numbers ``vector``. An anchor's
    positives are the ``positives`` best other rows of its label by inner product. Each gets the
    ``negatives`` best rows of other labels that score between the two percentages of its own
    score; a positive whose score is below zero has none. Ties go to the smaller id. Rows with a
    null take no part, only vectors of equal length are compared, and of rows that share an id
    the smallest counts.
    """
    rows = stage(vectors.select("vec_id", "label", "vector").dropna()
                 .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_r"))
                 .select("vec_id", "_r.label", "_r.vector", F.size("_r.vector").alias("size")), "vectors")
    counts = rows.agg(F.count("vec_id"), F.count(F.when(is_anchor, F.lit(1)))).first()
    n_rows, n_anchors = (max(1, -(-n // block)) for n in counts)
    anchors = rows.filter(is_anchor).withColumn("anchor_block", _dealt(n_anchors))

    def best(same_label: bool, k: int):
        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            out = {name.split()[0]: pa.array([], pa.int64()) for name in _FOUND.split(", ")}
            if left.num_rows and right.num_rows:
                known = left["positives"].to_pylist()
                width = max(map(len, known))
                scores = np.zeros((len(known), width), np.int64)
                low, high = np.full(scores.shape, _MOST), np.full(scores.shape, _NONE)
                partner = np.zeros(scores.shape, np.int64)
                for i, found in enumerate(known):
                    for r, p in enumerate(found):
                        partner[i, r], scores[i, r] = p["vec_id"] or 0, p["score"] or 0
                        low[i, r], high[i, r] = p["low"], p["high"]
                ranges, ids = Ranges(low, high, k), left["vec_id"].to_numpy()
                search(_matrix(left), ids, left["label"].to_numpy(), _matrix(right), right["vec_id"].to_numpy(),
                       right["label"].to_numpy(), same_label, ranges)
                i, r, place = np.nonzero(ranges.ids != _MOST)
                out = dict(zip(out, (ids[i], partner[i, r], scores[i, r], ranges.ids[i, r, place],
                                     ranges.scores[i, r, place])))
            return pa.table({name: pa.array(x, pa.int64()) for name, x in out.items()})
        return run

    def compare(asked: DataFrame, keys: list[str], same_label: bool, k: int) -> DataFrame:
        own = asked.select(*[F.col(c).alias(c) for c in asked.columns])  # both sides come from one table
        left = own.withColumn("row_block", _every(n_rows)).groupBy(*keys)
        right = rows.withColumn("row_block", _dealt(n_rows)).withColumn("anchor_block", _every(n_anchors)).groupBy(*keys)
        found = left.cogroup(right).applyInArrow(best(same_label, k), _FOUND)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    entry = "array<struct<vec_id: long, score: long, low: long, high: long>>"
    anyone = F.array(F.struct(F.lit(None), F.lit(None), F.lit(int(_NONE)), F.lit(int(_MOST)))).cast(entry)
    keys = ["size", "anchor_block", "row_block"]
    near = compare(anchors.withColumn("positives", anyone), [*keys, "label"], True, positives)
    part = lambda percent, up: F.expr(f"(score * {percent} - pmod(score * {percent}, 100)) div 100") + (
        F.when(F.expr(f"pmod(score * {percent}, 100)") > 0, 1).otherwise(0) if up else 0)
    known = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        "vec_id", "score", part(low_percent, True).alias("low"), part(high_percent, False).alias("high"))).cast(entry).alias("positives"))
    return compare(anchors.join(known, "vec_id"), keys, False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
