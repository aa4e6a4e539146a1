"""Exact top-k search by inner product with two cover trees.

Queries and candidates are dealt into blocks, and each pair of blocks is searched by one
task. There both sides are indexed: a node holds a centre and the covering radius around it,
and its children's centres are picked farthest first, which keeps them apart. Two nodes are
compared through their centres: no inner product between them can exceed
``<a, b> + r|b| + s|a| + rs``. Pairs that cannot reach the worst k-th score of the query node
are skipped with all they contain.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LEAF, _FAN = 256, 8
_NONE = -(1 << 63)


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list["Node"] = field(default_factory=list)

    def __post_init__(self):
        self.norm = float(np.linalg.norm(self.centre))


def cover_tree(points: np.ndarray, rows: np.ndarray, centre: np.ndarray | None = None) -> Node:
    """Tree over ``points[rows]``; leaves hold up to 256 rows, or any number of equal points."""
    centre = points[rows[0]] if centre is None else centre
    away = np.linalg.norm(points[rows] - centre, axis=1)
    node = Node(rows, centre, float(away.max()))
    if len(rows) <= _LEAF or node.radius == 0:
        return node
    owner, nearest, centres = np.zeros(len(rows), np.int64), away, [centre]
    while len(centres) < _FAN and nearest.max() > node.radius / 2:
        centres.append(points[rows[int(nearest.argmax())]])
        d = np.linalg.norm(points[rows] - centres[-1], axis=1)
        owner[d < nearest] = len(centres) - 1
        nearest = np.minimum(nearest, d)
    parts = [(c, rows[owner == i]) for i, c in enumerate(centres)]
    if max(len(r) for _, r in parts) > 0.95 * len(rows):  # a few outliers: halve the rest by distance
        order = np.argsort(away, kind="stable")
        parts = [(None, rows[half]) for half in np.array_split(order, 2)]
    node.children = [cover_tree(points, r, c) for c, r in parts if len(r)]
    return node


class _Best:
    """The k best (score, id) of every query, ties to the smaller id."""

    def __init__(self, n: int, k: int):
        self.scores, self.ids = np.full((n, k), _NONE), np.full((n, k), np.iinfo(np.int64).max)

    def worst(self, rows: np.ndarray) -> int:
        return int(self.scores[rows, -1].min())

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        better = (scores >= self.scores[rows, -1:]).any(1)
        rows, scores = rows[better], scores[better]
        k = self.scores.shape[1]
        scores = np.hstack([self.scores[rows], scores])
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        order = np.lexsort((ids, ~scores), axis=1)[:, :k]  # ~ reverses the order without overflow
        self.scores[rows] = np.take_along_axis(scores, order, 1)
        self.ids[rows] = np.take_along_axis(ids, order, 1)


def dual_tree_search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray,
                     k: int) -> _Best:
    """Best k of ``points`` for every query, never a point with the query's own id. Integer vectors."""
    best = _Best(len(queries), k)
    q, p = queries.astype(np.float64), points.astype(np.float64)
    exact = float(np.abs(q).max(initial=0)) * float(np.abs(p).max(initial=0)) * q.shape[1] < 1 << 53

    def bound(a: Node, b: Node) -> float:
        top = a.centre @ b.centre + a.radius * b.norm + b.radius * a.norm + a.radius * b.radius
        return top + 1e-9 * (abs(top) + a.norm * b.norm) + 1e-6

    todo = [(cover_tree(q, np.arange(len(q))), cover_tree(p, np.arange(len(p))))]
    while todo:
        a, b = todo.pop()
        if bound(a, b) < best.worst(a.rows):
            continue
        if not a.children and not b.children:
            for rows in np.array_split(b.rows, -(-len(b.rows) // 2048)):
                scores = (q[a.rows] @ p[rows].T).astype(np.int64) if exact else queries[a.rows] @ points[rows].T
                scores[query_ids[a.rows, None] == ids[rows]] = _NONE
                best.add(a.rows, scores, ids[rows])
            continue
        split_a = a.children and (not b.children or a.radius > b.radius)
        pairs = [(c, b) for c in a.children] if split_a else [(a, c) for c in b.children]
        todo += sorted(pairs, key=lambda x: bound(*x))  # the most promising pair is taken first
    return best


def quantised(vector: Column, scale: float = 256) -> Column:
    """``floor(scale * x)`` of every component; null for a vector that is null, empty or has a
    null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return F.when(finite & (F.size(vector) > 0), whole)


def top_k(vectors: DataFrame, is_query: Column, k: int, block: int = 8192) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best rows for every query row, exactly.

    ``vectors`` has ``vec_id`` and an integer array ``vector``; rows with a null in either take
    no part, and only vectors of equal length are compared. A query never finds its own id.
    Ties go to the smaller id; a repeated row can be found as often as it occurs, and asks once.
    """
    rows = vectors.select("vec_id", "vector").dropna().withColumn("size", F.size("vector"))
    queries = rows.filter(is_query).distinct()
    n_data, n_query = (max(1, -(-df.count() // block)) for df in (rows, queries))
    deal = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = rows.withColumn("data_block", deal(n_data)).withColumn("query_block", every(n_query))
    asked = queries.withColumn("query_block", deal(n_query)).withColumn("data_block", every(n_data))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            as_matrix = lambda t: np.array(
                t["vector"].combine_chunks().flatten().to_numpy(), np.int64).reshape(t.num_rows, -1)
            query_ids, ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
            best = dual_tree_search(as_matrix(left), query_ids, as_matrix(right), ids, k)
            real = best.scores != _NONE
            found = {"query_id": np.repeat(query_ids, real.sum(1)), "vec_id": best.ids[real], "score": best.scores[real]}
        return pa.table({name: pa.array(x, pa.int64()) for name, x in found.items()})

    keys = ["size", "query_block", "data_block"]
    found = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
