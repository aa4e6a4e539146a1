"""Exact k-nearest-neighbour join over feature arrays, by Euclidean distance.

A bounded set of rows serves as pivots, and every row belongs to the cell of its nearest pivot.
Cells that lie together form an area, and each area is searched in tasks of its own.

* A query first searches the area around it. The k-th distance found there is an upper limit.
* It then visits the other areas with a cell that may hold a row within that limit. The rows of
  a cell are closer to its pivot than to the query's, and no farther from it than its radius;
  both say how close they can be to the query. The nearest rows of all these searches remain.

Inside an area the same limits say which cells to look at. Areas are cut into parts of bounded
size on both sides, so a crowded one is shared by many tasks. A query first takes one part of a
crowded area, only for the limit, and then visits the whole of it. Each part returns at most k rows
per query. Of equal rows only the k + 1 with the smallest ids can be found, so others are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chemledger.session import materialise

MAX_PIVOTS = 4096
AREA_ROWS = 1 << 15
PART_ROWS = 1 << 16
_PAIRS = 1 << 20  # distances held at once
_SLACK = 1e-12  # covers rounding where squared distances are compared


def complete(features: str = "features"):
    """Whether an array is there, not empty, and holds finite numbers only."""
    return F.coalesce((F.size(features) > 0) & F.forall(
        features, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """All distances between the rows of two matrices; equal rows give equal distances."""
    total = np.zeros((len(x), len(y)))
    for a, b in zip(x.T, y.T):
        total += (a[:, None] - b) ** 2
    return np.sqrt(total)


def _squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All squared distances from one matrix product, and how far rounding may take those of each row."""
    x0, y0 = x - y[0], y - y[0]
    own, others = (x0 ** 2).sum(1), (y0 ** 2).sum(1)
    rough = np.column_stack([x0, own, np.ones(len(x))]) @ np.column_stack([-2 * y0, np.ones(len(y)), others]).T
    return rough, _SLACK * (own + others.max())


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _slices(n: int, width: int) -> Iterator[slice]:
    step = max(1, _PAIRS // max(1, width))
    return (slice(i, i + step) for i in range(0, n, step))


def _in_areas(pivots: np.ndarray, areas: int) -> tuple[np.ndarray, np.ndarray]:
    """The pivots ordered so that those of an area follow each other, and where each area starts."""
    parts = [pivots]
    while len(parts) < areas and max(map(len, parts)) > 1:
        parts = [half for p in parts for half in np.array_split(p[np.argsort(p[:, np.ptp(p, axis=0).argmax()])], 2) if len(half)]
    return np.concatenate(parts), np.cumsum([0, *map(len, parts[:-1])])


def _cells_of(pivots: np.ndarray, starts: np.ndarray):
    """Adds each row's cell, its distance to the pivot and its area, named by the area's first cell."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("features"))
            home = np.zeros(len(x), np.int64)
            for part in _slices(len(x), len(pivots)):
                home[part] = _squares(x[part], pivots)[0].argmin(1)
            away = np.sqrt(((x - pivots[home]) ** 2).sum(1))
            cell = starts[np.searchsorted(starts, home, side="right") - 1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home), pa.array(away), pa.array(cell)],
                                             names=[*batch.schema.names, "home", "away", "cell"])
    return assign


def _reachable(squares: np.ndarray, slack: np.ndarray, home: np.ndarray, away: np.ndarray, limit: np.ndarray,
               apart: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Which cells may hold a row within each query's limit. ``squares`` are the queries' squared distances
    to the cells' pivots but for ``slack``, ``apart`` the distances between all pivots and the cells' own."""
    limit, away, slack = limit[:, None], away[:, None], slack[:, None]
    nearer = squares <= apart[home] * (2 * limit * (1 + 1e-9)) + (away ** 2 + slack)
    reach = np.maximum(limit + radius, 0) * (1 + 1e-9)
    return nearer & (squares <= reach ** 2 + slack) & (radius >= 0)


def _between(pivots: np.ndarray) -> np.ndarray:
    return np.maximum(distances(pivots, pivots), np.finfo(float).tiny)


def _visits(pivots: np.ndarray, radius: np.ndarray, closest: np.ndarray, k: int, starts: np.ndarray | None = None):
    """One row per query and area that may hold one of its k nearest rows; without ``starts``, each
    cell is an area. A query's ``limit`` may be known. If not, the rows closest to the pivots give one.
    Its ``cell``, if there, is an area that it has searched already."""
    starts = np.arange(len(pivots)) if starts is None else starts
    apart = _between(pivots)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("features"))
            known = batch.column("limit").to_numpy() if "limit" in batch.schema.names else np.full(len(x), np.inf)
            for part in _slices(len(x), closest.size):
                (d, slack), limit = _squares(x[part], pivots), known[part].copy()
                open_ = np.flatnonzero(np.isinf(limit))
                if len(open_) and closest.size >= k:
                    within = (np.sqrt(np.maximum(d[open_] + slack[open_, None], 0))[:, :, None] + closest).reshape(len(open_), -1)
                    limit[open_] = np.partition(within, k - 1, axis=1)[:, k - 1]
                near = _reachable(d, slack, d.argmin(1), np.sqrt(np.maximum(d.min(1), 0)), limit, apart, radius)
                areas = np.logical_or.reduceat(near, starts, axis=1)
                if "cell" in batch.schema.names:
                    areas &= batch.column("cell").to_numpy()[part, None] != starts
                query, area = np.nonzero(areas)
                found = batch.slice(part.start, len(d)).take(pa.array(query))
                names = [n for n in found.schema.names if n not in ("cell", "limit")]
                yield pa.RecordBatch.from_arrays(
                    [*(found.column(n) for n in names), pa.array(limit[query]), pa.array(starts[area])],
                    names=[*names, "limit", "cell"])
    return visit


def _first(query: np.ndarray, away: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest of each query's rows, ties to the smaller id, ordered by query and rank."""
    order = np.lexsort((ids, away, query))
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    order, query = order[rank < k], query[rank < k]
    return query, away[order], ids[order]


def _within(x: np.ndarray, limit: np.ndarray, own: np.ndarray, y: np.ndarray, ids: np.ndarray, k: int):
    """The k nearest rows of ``y`` within each query's limit, except the query's own: query, distance, id."""
    found = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
    for part in _slices(len(x), len(y)):
        rough, slack = _squares(x[part], y)  # what may be near is then measured exactly
        most = limit[part] ** 2 * (1 + 1e-9) + slack
        if len(y) > k + 1 and np.isinf(most).any():
            most = np.minimum(most, np.partition(rough, k, axis=1)[:, k] + 2 * slack)
        query, row = np.nonzero(rough <= most[:, None])
        total = np.zeros(len(query))
        for a, b in zip(x[part].T, y.T):
            total += (a[query] - b[row]) ** 2
        query, away, row = query + part.start, np.sqrt(total), ids[row]
        real = (away <= limit[query]) & (row != own[query])
        found.append(_first(query[real], away[real], row[real], k))
    return tuple(map(np.concatenate, zip(*found)))


def _search(asked: pa.Table, held: pa.Table, pivots: np.ndarray, apart: np.ndarray, radius: np.ndarray, k: int):
    """The k nearest of the held rows within each query's limit (query, distance, id), and the limits
    that they give."""
    x, own, home, away = _matrix(asked["features"]), *(asked[c].to_numpy() for c in ("id", "home", "away"))
    limit = asked["limit"].to_numpy().copy()
    y, ids, cells = _matrix(held["features"]), held["id"].to_numpy(), held["home"].to_numpy()
    order = np.argsort(cells, kind="stable")
    y, ids = y[order], ids[order]
    here, begin = np.unique(cells[order], return_index=True)
    spans = [slice(a, b) for a, b in zip(begin, [*begin[1:], len(y)])]
    best = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
    for near_home in (True, False):  # the cell around a query lowers its limit for the others
        found = [best]
        for cell, span in zip(here, spans):
            queries = home == cell
            if not near_home:
                squares, slack = _squares(x, pivots[[cell]])
                queries = ~queries & _reachable(squares, slack, home, away, limit, apart[:, [cell]], radius[[cell]])[:, 0]
            queries = np.flatnonzero(queries)
            if len(queries):
                q, d, i = _within(x[queries], limit[queries], own[queries], y[span], ids[span], k)
                found.append((queries[q], d, i))
        best = _first(*map(np.concatenate, zip(*found)), k)
        full = np.flatnonzero(np.bincount(best[0], minlength=len(x)) == k)
        limit[full] = best[1][np.searchsorted(best[0], full, side="right") - 1]
    return best, limit


def nearest_rows(queries: DataFrame, rows: DataFrame, k: int, bring: Sequence[str] = ()) -> DataFrame:
    """``query_id, rank, id, distance``: the k nearest rows of every query, all if there are fewer.

    Both sides have a unique ``id`` (long) and ``features`` (array of doubles of one length). A
    query never finds the row with its own id. Ties go to the smaller id. Rows whose features
    are null, empty, or hold a null or a non-finite number take no part. ``bring`` names further
    columns of ``rows`` that come with each row found; they depend on the id only. The result is
    partitioned by ``query_id``.
    """
    spark = rows.sparkSession
    brought = "".join(f", {c} {rows.schema[c].dataType.simpleString()}" for c in bring)
    rows, queries = (df.select("id", F.col("features").cast("array<double>").alias("features"), *more).filter(complete())
                     for df, more in ((rows, bring), (queries, ())))
    n = rows.count()
    if not n:
        return spark.createDataFrame([], f"query_id long, rank int, id long, distance double{brought}")
    # Copies of a row would all be one pivot, so pivots are drawn from the distinct hashes.
    hashed = rows.groupBy(F.xxhash64("features").alias("h")).agg(F.min("features").alias("features"))
    drawn = hashed.orderBy("h").limit(min(MAX_PIVOTS, math.isqrt(n) + 1)).collect()
    pivots, starts = _in_areas(np.array([r["features"] for r in drawn]), -(-n // AREA_ROWS))
    shape = "id long, features array<double>{}, home long, away double".format
    place = lambda df, more="": materialise(df.mapInArrow(_cells_of(pivots, starts), f"{shape(more)}, cell long"))

    copy = F.row_number().over(Window.partitionBy("features").orderBy("id"))
    own = place(rows.withColumn("copy", copy).filter(F.col("copy") <= k + 1).drop("copy"), brought)
    near = own.select("home", "away", F.row_number().over(Window.partitionBy("home").orderBy("away")).alias("r"))
    least = near.filter(F.col("r") <= k + 1).groupBy("home").agg(F.collect_list("away").alias("closest"))
    cells = own.groupBy("home", "cell").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).join(least, "home").collect()
    radius, closest = np.full(len(pivots), -np.inf), np.full((len(pivots), k + 1), np.inf)
    in_area = dict.fromkeys(starts.tolist(), 0)
    for c in cells:
        radius[c["home"]] = c["radius"]
        closest[c["home"], :len(c["closest"])] = c["closest"]
        in_area[c["cell"]] += c["n"]
    apart = _between(pivots)

    deal = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    def together(asked: DataFrame, counts: DataFrame, row_part, search, schema: str) -> DataFrame:
        """Brings queries and rows of each area together, in parts of bounded size."""
        asks = {r["cell"]: r["n"] for r in counts.collect()}
        parts = [(cell, -(-n // PART_ROWS), -(-asks[cell] // PART_ROWS)) for cell, n in in_area.items() if n and cell in asks]
        cut = lambda df: df.join(F.broadcast(spark.createDataFrame(  # at most one row per pivot
            parts, "cell long, row_parts long, query_parts long")), "cell")
        left = cut(asked).withColumn("q", deal("query_parts")).withColumn("r", row_part("row_parts"))
        right = cut(own).withColumn("r", deal("row_parts")).withColumn("q", every("query_parts"))
        left, right = (df.drop("row_parts", "query_parts").groupBy("cell", "q", "r") for df in (left, right))
        return left.cogroup(right).applyInArrow(search, schema)

    def nearest(asked: pa.Table, held: pa.Table) -> tuple[np.ndarray, pa.Table, np.ndarray]:
        """The positions of the queries, the rows found for them, and the limits that they give."""
        best, limit = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)), asked["limit"].to_numpy()
        if asked.num_rows and held.num_rows:
            best, limit = _search(asked, held, pivots, apart, radius, k)
        found = held.select(bring).take(pc.index_in(pa.array(best[2]), value_set=held["id"])) if bring else pa.table({})
        return best[0], pa.table([best[2], best[1], *found.columns], names=["id", "distance", *bring]), limit

    def first_search(asked: pa.Table, held: pa.Table) -> pa.Table:
        query, found, limit = nearest(asked, held)
        cell = asked["cell"].to_numpy()
        if asked.num_rows and in_area[cell[0]] > PART_ROWS:  # other parts of the area are still to be searched
            query, found, cell = query[:0], found[:0], np.full(len(cell), -1)
        begin = np.searchsorted(query, np.arange(asked.num_rows + 1)).astype(np.int32)
        near = pa.ListArray.from_arrays(pa.array(begin), found.to_struct_array().combine_chunks())
        return pa.table([*(asked[c] for c in ("id", "features", "home", "away")), limit, cell, near],
                        names=["id", "features", "home", "away", "limit", "cell", "near"])

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        query, found, _ = nearest(asked, held)
        return found.add_column(0, "query_id", asked["id"].take(pa.array(query)))

    count = F.count(F.lit(1)).alias("n")
    placed = place(queries).withColumn("limit", F.lit(float("inf")))
    row = f"id long, distance double{brought}"
    asked = materialise(together(placed, placed.groupBy("cell").agg(count), deal, first_search,
                                 f"{shape('')}, limit double, cell long, near array<struct<{row}>>"))
    visits = asked.drop("near").mapInArrow(_visits(pivots, radius, closest, k + 1, starts), f"{shape('')}, limit double, cell long")
    # The visits are worked out again rather than kept: they take far more room than the queries.
    found = together(visits, visits.groupBy("cell").agg(count), every, search, f"query_id long, {row}")
    found = found.unionByName(asked.select(F.col("id").alias("query_id"), F.inline("near")))
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "distance", *bring))
