"""Take the first rows of each class in a given order, without sorting the table.

Only the row at the wanted rank has to be known; all before it are taken by one filter. It is
found by narrowing: rows are counted in 4096 equal value ranges, the range that holds the rank
is counted again in finer ones, and once few rows are left, they are compared directly. A
billion evenly spread values need two counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGES = 4096
FEW_ROWS = 10_000


def rows_at(df: DataFrame, order: list[Column], ranks: dict[tuple, int], by: list[str]) -> dict[tuple, tuple]:
    """The ``order`` values of the row at a rank (from 0) of each class; ranks past the end are absent.

    The first of ``order`` is a whole number, from 0, that few rows share; the others break
    its ties. ``ranks`` is keyed by the values of ``by``.
    """
    spark, types = df.sparkSession, ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in by)
    values = df.select(*by, order[0].alias("_v"), F.struct(*[c.alias(f"_{i}") for i, c in enumerate(order)]).alias("_o"))
    low, high = values.agg(F.min("_v"), F.max("_v")).first()
    if low is None:
        return {}
    step = -(-(high - low + 1) // RANGES)
    searched = {k: (low, step, RANGES, rank) for k, rank in ranks.items()}  # from, range size, ranges, rank within
    found, few = {}, {}

    def within(targets: dict) -> DataFrame:
        names = list(targets)
        rows = [(*k, i, targets[k][0], targets[k][1], targets[k][0] + targets[k][1] * targets[k][2]) for i, k in enumerate(names)]
        bounds = spark.createDataFrame(rows, f"{types + ', ' if by else ''}_t int, _from long, _step long, _to long").alias("b")
        same = reduce(Column.__and__, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in by],
                      (F.col("_v") >= F.col("_from")) & (F.col("_v") < F.col("_to")))
        return values.alias("a").join(F.broadcast(bounds), same)  # one row per class

    while searched:
        names, counts = list(searched), {}
        at = F.expr("(_v - _from) div _step").alias("at")
        for r in within(searched).groupBy("_t", at).count().collect():
            counts.setdefault(r["_t"], []).append((r["at"], r["count"]))
        narrowed = {}
        for i, k in enumerate(names):
            start, step, _, rank = searched[k]
            for at, n in sorted(counts.get(i, [])):
                if rank < n:
                    finer = -(-step // RANGES)
                    if n > FEW_ROWS and step == 1:
                        raise ValueError(f"{n} rows share one value; add a finer first order")
                    (few if n <= FEW_ROWS else narrowed)[k] = (
                        (start + at * step, step, 1, rank) if n <= FEW_ROWS else (start + at * step, finer, -(-step // finer), rank))
                    break
                rank -= n
        searched = narrowed
    names, rows = list(few), {}
    for r in within(few).select("_t", "_o").collect() if few else []:
        rows.setdefault(r["_t"], []).append(tuple(r["_o"]))
    for i, k in enumerate(names):
        found[k] = sorted(rows[i], key=lambda o: [(x is not None, x) for x in o])[few[k][3]]
    return found


def is_among_first(df: DataFrame, order: list[Column], quotas: dict[tuple, int], by: list[str]) -> Column:
    """Whether a row is among the first ``quotas[class]`` rows of its class, in ``order``, which
    must tell all rows of a class apart. Classes without a quota have no such rows."""
    ends = rows_at(df, order, quotas, by)
    types = df.select(*[c.alias(f"_{i}") for i, c in enumerate(order)]).schema
    chosen = F.lit(False)
    for k in quotas:
        mine = reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(by, k)], F.lit(True))
        end = F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(ends.get(k, ()), types)])
        before = F.struct(*[c.alias(f.name) for c, f in zip(order, types)]) < end if k in ends else F.lit(True)
        chosen = chosen | (mine & before)
    return chosen
