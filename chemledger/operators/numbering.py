"""Dense numbering and carry-forward over a total order, without a single-task window.

A window with no ``partitionBy`` (or partitioned by a two-valued label) runs in one or
two tasks, which does not survive a large table. Both helpers here cut the order into
range buckets with ``repartitionByRange``, work inside each bucket, and fix up each
bucket with a tiny per-bucket summary (a row count or a last value) that is joined back
with a broadcast. The summary has one row per bucket and label, so its size is bounded
by the partition count times the number of labels, never by the data.

Results do not depend on how the buckets fall: buckets are contiguous ranges of a
total order, so the rank of a row is the rows of earlier buckets plus its place in its
own bucket. The bucketed rows are checkpointed once and both the summary and the rows
read that copy: range bounds come from sampling the input, and an input that is itself a
shuffle result could be bucketed differently if it were read twice. The checkpoint also
lets a lost executor re-read its rows instead of renumbering them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemledger.session import materialise

_POS_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33
# Inputs up to this many rows are numbered by one ordinary window: the count that proves
# the bound is cheaper than range sampling, a checkpoint and a prefix join.
SMALL_ROWS = 100_000


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def _as_columns(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_rows(df: DataFrame, order_by: list, id_col: str = "id", start: int | Column = 1,
                by: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order_by`` (within each ``by`` label).

    ``order_by`` must be a total order of the rows (add a tie-breaker key). ``start`` may
    be a Python int or a column (for instance a broadcast ``max(id) + 1``). ``by`` is for
    low-cardinality labels such as a class or a split; many-valued groups should use an
    ordinary partitioned window instead.
    """
    by = list(by or [])
    order_cols = _as_columns(order_by)
    start_col = start if isinstance(start, Column) else F.lit(start)
    # The input is computed once: the size check and the numbering both read this copy.
    df = materialise(df)
    if buckets is None and df.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS:
        w = Window.partitionBy(*by).orderBy(*order_cols) if by else Window.orderBy(*order_cols)
        return df.withColumn(id_col, (start_col + F.row_number().over(w) - 1).cast("long"))
    n = _bucket_count(df, buckets)
    by_cols = [F.col(c) for c in by]
    ranged = df.repartitionByRange(n, *by_cols, *order_cols).sortWithinPartitions(
        *by_cols, *order_cols)
    tagged = materialise(
        ranged.withColumn("_nb_bucket", F.spark_partition_id())
        .withColumn("_nb_pos", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("long"), _POS_SHIFT))
    )
    # One row per (bucket, label): where the label starts in the bucket and how many rows it has.
    summary = tagged.groupBy("_nb_bucket", *by).agg(
        F.min("_nb_pos").alias("_nb_first"), F.count(F.lit(1)).alias("_nb_rows"))
    w = Window.partitionBy(*by).orderBy("_nb_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn(
        "_nb_before", F.coalesce(F.sum("_nb_rows").over(w), F.lit(0))).drop("_nb_rows")
    out = (
        tagged.join(F.broadcast(summary), ["_nb_bucket", *by], "inner")
        .withColumn(id_col, (start_col + F.col("_nb_before") + F.col("_nb_pos")
                             - F.col("_nb_first")).cast("long"))
        .select(*[F.col(c) for c in df.columns], F.col(id_col))
    )
    return out


def carry_forward(df: DataFrame, order_by: list, value: Column, out_col: str,
                  buckets: int | None = None) -> DataFrame:
    """``out_col`` = the latest non-null ``value`` at or before each row in the total order.

    Inside a bucket an ordinary running ``last(ignorenulls)`` does the work; rows whose
    bucket has no value yet take the last value of the nearest earlier bucket, found from
    a one-row-per-bucket summary.
    """
    n = _bucket_count(df, buckets)
    order_cols = _as_columns(order_by)
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = materialise(
        ranged.withColumn("_cf_bucket", F.spark_partition_id())
        .withColumn("_cf_pos", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("long"), _POS_SHIFT))
        .withColumn("_cf_value", value)
    )
    # Running value inside each bucket: partitioned by the bucket, so no extra skew.
    w_in = Window.partitionBy("_cf_bucket").orderBy("_cf_pos").rowsBetween(
        Window.unboundedPreceding, 0)
    local = tagged.withColumn("_cf_local", F.last("_cf_value", ignorenulls=True).over(w_in))
    summary = (
        tagged.filter(F.col("_cf_value").isNotNull())
        .groupBy("_cf_bucket")
        .agg(F.max_by("_cf_value", "_cf_pos").alias("_cf_last"))
    )
    w_prev = Window.orderBy("_cf_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket; this tiny window is the only unpartitioned step.
    carried = summary.withColumn(
        "_cf_prev", F.last("_cf_last", ignorenulls=True).over(w_prev)).drop("_cf_last")
    return (
        local.join(F.broadcast(carried), "_cf_bucket", "left")
        .withColumn(out_col, F.coalesce("_cf_local", "_cf_prev"))
        .drop("_cf_bucket", "_cf_pos", "_cf_value", "_cf_local", "_cf_prev")
    )
