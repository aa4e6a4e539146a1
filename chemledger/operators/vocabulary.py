"""Which terms belong to a group, judged by how the terms spread over all groups.

A term that speaks for a group occurs in it more often than chance would have it; verdict words,
dates and headings occur everywhere. The log-likelihood ratio (Dunning, 1993) compares the two
cases and stays reliable for rare terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ratio that chance exceeds once in a thousand times.
LEAST_SCORE = 10.83


def _part(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def associated_terms(occurrences: DataFrame, group: str, term: str = "term",
                     least_score: float = LEAST_SCORE) -> DataFrame:
    """``(<group>, <term>, score)`` for terms over-represented in a group.

    ``occurrences`` has one row per occurrence; nulls don't count. A term seen too rarely to
    tell, or only as often as elsewhere, is absent.
    """
    pairs = occurrences.dropna(subset=[group, term]).groupBy(group, term).agg(F.count(F.lit(1)).cast("double").alias("_both"))
    of_term = pairs.groupBy(term).agg(F.sum("_both").alias("_term"))
    of_group = pairs.groupBy(group).agg(F.sum("_both").alias("_group"))
    total = pairs.agg(F.sum("_both").alias("_all"))
    both, in_term, in_group, n = (F.col(c) for c in ("_both", "_term", "_group", "_all"))
    score = 2 * (_part(both, in_term * in_group / n)
                 + _part(in_term - both, in_term * (n - in_group) / n)
                 + _part(in_group - both, (n - in_term) * in_group / n)
                 + _part(n - in_term - in_group + both, (n - in_term) * (n - in_group) / n))
    return (pairs.join(of_term, term).join(of_group, group).join(F.broadcast(total), F.lit(True))
            .filter(both * n > in_term * in_group).select(group, term, score.alias("score"))
            .filter(F.col("score") >= least_score))
