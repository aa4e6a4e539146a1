"""SMOTE-ENN rebalancing over feature arrays, with exact neighbours.

SMOTE (Chawla et al., 2002) adds minority rows on the segment between a row and one of
its k nearest same-class neighbours until the classes balance; ENN (Wilson, 1972) then
drops every row whose nearest neighbours do not all share its label (Batista et al.,
2004 combine the two).

Neighbours come from the exact join in ``knn``; SMOTE asks only for those of the rows it
drew. Draws are seeded hashes, so a rerun or a retried task gives the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemledger.operators.datasets import class_counts
from chemledger.operators.knn import complete, nearest_rows
from chemledger.operators.numbering import number_rows
from chemledger.session import materialise

_BITS = 60


def _bits(seed: int, tag: str, *parts: Column) -> Column:
    """The first 60 bits of the hex md5 of ``'<seed>:<tag>:<part>:...'`` as a long; the
    same formula gives the same draws in any engine."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, _BITS // 4), 16, 10).cast("long")


def _uniform(seed: int, tag: str, *parts: Column) -> Column:
    """A seeded draw in [0, 1)."""
    return _bits(seed, tag, *parts).cast("double") / float(2 ** _BITS)


def smote(rows: DataFrame, k: int = 5, seed: int = 0, label: str = "activity", features: str = "features",
          key: str = "subs_id") -> DataFrame:
    """Original rows plus synthetic minority rows until every class equals the largest.

    Draw ``j`` of a class picks a row and one of its k same-class neighbours by seeded
    hashes and a gap in [0, 1); the new features are ``x + gap * (neighbour - x)``.
    Synthetic rows have a null key and ``synthetic`` true. Rows without complete features
    are left out, and a class of one row is not added to.
    """
    spark, key_type = rows.sparkSession, rows.schema[key].dataType
    base = rows.select(F.col(key), F.col(label).alias("activity"), F.col(features).cast("array<double>").alias("features"))
    base = number_rows(base.filter(complete()), [F.col(key)], "id", start=0, by=["activity"])
    counts = {c[0]: n for c, n in class_counts(base, "activity").items()}
    out = base.select(key, "activity", "features", F.lit(False).alias("synthetic"))
    added = []
    for c, n in counts.items():
        extra = max(counts.values()) - n
        if not extra or n < 2:
            continue
        draw = lambda tag: _bits(seed, tag, F.lit(c), F.col("id"))
        drawn = spark.range(extra).select(
            F.pmod(draw("row"), F.lit(n)).alias("query_id"),
            (F.pmod(draw("neighbour"), F.lit(min(k, n - 1))) + 1).cast("int").alias("rank"),
            _uniform(seed, "gap", F.lit(c), F.col("id")).alias("gap"))
        own = base.filter(F.col("activity") == c).select("id", "features")
        near = nearest_rows(own.join(drawn.select(F.col("query_id").alias("id")).distinct(), "id"), own, k)
        ends = (drawn.join(near.select("query_id", "rank", "id"), ["query_id", "rank"])
                .join(own.withColumnRenamed("features", "_to"), "id").drop("id")
                .join(own.withColumnRenamed("id", "query_id"), "query_id"))
        added.append(ends.select(
            F.lit(None).cast(key_type).alias(key), F.lit(c).alias("activity"),
            F.transform("features", lambda x, i: x + F.col("gap") * (F.get("_to", i) - x)).alias("features"),
            F.lit(True).alias("synthetic")))
    return reduce(DataFrame.unionByName, added, out)


def edited_nearest_neighbours(rows: DataFrame, k: int = 3, key: str = "subs_id") -> DataFrame:
    """Drop rows whose k nearest neighbours (any class) do not all share their label."""
    numbered = materialise(number_rows(rows, ["activity", "features", "synthetic", key], "id", start=0))
    labels = numbered.select("id", F.col("activity").alias("_other"))
    near = nearest_rows(numbered, numbered, k).select("query_id", "id").join(labels, "id").drop("id")
    others = near.groupBy(F.col("query_id").alias("id")).agg(F.min("_other").alias("_low"), F.max("_other").alias("_high"))
    agrees = (F.col("_low") == F.col("activity")) & (F.col("_high") == F.col("activity"))
    return (numbered.join(others, "id", "left").filter(F.col("_low").isNull() | agrees)
            .select(key, "activity", "features", "synthetic"))


def smote_enn(rows: DataFrame, k_smote: int = 5, k_enn: int = 3, seed: int = 0, label: str = "activity",
              features: str = "features", key: str = "subs_id") -> DataFrame:
    """SMOTE, then ENN. Returns ``(<key>, activity, features, synthetic)``."""
    return edited_nearest_neighbours(smote(rows, k_smote, seed, label, features, key), k_enn, key)
