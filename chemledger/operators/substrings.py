"""Find which of many names occur inside which texts, without testing every pair.

A text that contains a name also contains each of its runs of four characters. Every name is
looked up by the one of its runs that the fewest texts hold, and only texts with that run are
tested for the whole name. Names shorter than that are their own run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemledger.session import materialise

RUN = 4


def _runs(text: Column, size: int) -> Column:
    """Distinct runs of ``size`` characters; none in shorter texts."""
    last = F.length(text) - size + 1
    return F.when(last > 0, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.substring(text, i, F.lit(size))))
    ).otherwise(F.array().cast("array<string>"))


def contained_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``(text, name)`` for every distinct text and name where the text contains the name.

    Case counts and nulls match nothing. The empty name is in every text.
    """
    names = names.select("name").filter(F.col("name").isNotNull()).distinct()
    own = F.when(F.length("name") < RUN, F.array("name")).otherwise(_runs(F.col("name"), RUN))
    wanted = materialise(names.select("name", F.explode(own).alias("run")))
    every = F.concat(F.array(F.lit("")), *[_runs(F.col("text"), size) for size in range(1, RUN + 1)])
    held = materialise(texts.select("text").filter(F.col("text").isNotNull()).distinct()
                       .select("text", F.explode(every).alias("run"))
                       .join(wanted.select("run").distinct(), "run", "left_semi"))
    holders = held.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    rarest = (wanted.join(holders, "run", "left").groupBy("name")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "run")).alias("r")).select("name", "r.run"))
    return held.join(rarest, "run").filter(F.contains("text", "name")).select("text", "name")
