"""Join texts that differ by at most two edits (a character inserted, deleted or replaced).

A text is cut into three pieces. Two edits can touch only two of them, so a text within two
edits still holds the third piece unchanged, shifted by at most two characters. Every name
publishes its three pieces; every text looks up the substrings that could be one, at most 75
however long it is. The pairs that meet are confirmed by their true distance, inside the join.
Texts and names of fewer than three characters have empty pieces, which meet by length alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST = 2
_PIECES = MOST + 1


def _cut(i, length):
    return F.floor(i * length / _PIECES).cast("int")


def _range(low, high):
    return F.explode(F.sequence(low, high))


def within_two_edits(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``(text, name, distance)`` for all pairs of distinct, non-null ``text`` and ``name`` values
    that are at most two edits apart. Case counts; characters are code points."""
    known = names.select("name").distinct().filter(F.col("name").isNotNull())
    known = known.withColumn("size", F.length("name")).withColumn("piece", _range(F.lit(0), F.lit(MOST)))
    start, end = _cut(F.col("piece"), F.col("size")), _cut(F.col("piece") + 1, F.col("size"))
    known = known.withColumn("part", F.substring("name", start + 1, end - start))

    asked = texts.select("text").distinct().filter(F.col("text").isNotNull()).withColumn("_n", F.length("text"))
    asked = asked.withColumn("size", _range(F.greatest(F.lit(0), F.col("_n") - MOST), F.col("_n") + MOST))
    asked = asked.withColumn("piece", _range(F.lit(0), F.lit(MOST))).withColumn("_at", start).withColumn("_len", end - start)
    asked = asked.withColumn("_at", _range(F.col("_at") - MOST, F.col("_at") + MOST))
    asked = asked.filter((F.col("_at") >= 0) & (F.col("_at") + F.col("_len") <= F.col("_n")))
    # A text can have the same part in up to five places. Sorting them out here would hold all parts of
    # a task's texts in memory, so the few pairs that then meet again are dropped in the end.
    asked = asked.select("text", "size", "piece", F.substring("text", F.col("_at") + 1, F.col("_len")).alias("part"))

    distance = F.levenshtein("text", "name", MOST)  # -1 beyond
    return (asked.join(known, ["size", "piece", "part"]).select("text", "name", distance.alias("distance"))
            .filter(F.col("distance") >= 0).distinct())
