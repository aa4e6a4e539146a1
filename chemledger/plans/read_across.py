"""Verdicts suggested by similar substances."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chemledger.operators.knn import complete, nearest_rows
from chemledger.plans.classify import CLASSIFY_ENDPOINTS_SQL, classify_endpoints
from chemledger.session import materialise
from chemledger.sources.tables import Inventory

DESCRIPTORS = 8
# The endpoints whose evidence can also say no.
TWO_SIDED = ["PBT", "vPvB"]


def suggest_from_neighbours(verdicts: DataFrame, descriptors: DataFrame, k: int = 5) -> DataFrame:
    """``subs_id, endpoint, suggested, distance, neighbours`` for every undecided substance.

    ``verdicts`` is ``(subs_id, endpoint, verdict)``, decided where the verdict is YES or NO.
    The k decided substances with the closest descriptors vote, and a tie means YES.
    ``neighbours`` lists them, nearest first, and ``distance`` is that of the nearest.
    Substances without complete descriptors take no part; an endpoint that nothing decides
    gives no rows.
    """
    known = descriptors.select("subs_id", F.col("descriptors").alias("features"))
    # An id can stand in several rows, and all of them vote when it is a neighbour.
    of_id = F.collect_list(F.struct("endpoint", F.when(F.col("verdict") == "YES", 1).otherwise(-1).alias("vote"))).over(
        Window.partitionBy("subs_id"))
    votes = F.transform(F.filter(of_id, lambda v: v["endpoint"] == F.col("endpoint")), lambda v: v["vote"])
    rows = materialise(verdicts.join(known.filter(complete() & (F.size("features") == DESCRIPTORS)), "subs_id")
                       .withColumn("votes", votes).withColumnRenamed("subs_id", "id"))
    decided = F.col("verdict").isin("YES", "NO")

    def suggest(endpoint: str) -> DataFrame:
        own = rows.filter(F.col("endpoint") == endpoint)
        # Neighbours bring their votes along, so each query's rows stay where the search has put them.
        near = nearest_rows(own.filter(~decided), own.filter(decided), k, bring=["votes"])
        near = near.select("query_id", "rank", "id", "distance", F.explode("votes").alias("vote"))
        return near.groupBy(F.col("query_id").alias("subs_id")).agg(
            F.lit(endpoint).alias("endpoint"), F.when(F.sum("vote") >= 0, "YES").otherwise("NO").alias("suggested"),
            F.min("distance").alias("distance"),
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "id"))), lambda n: n["id"]).alias("neighbours"))

    return reduce(DataFrame.unionByName, map(suggest, TWO_SIDED))


def read_across(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested PBT and vPvB verdicts for substances whose facts decide neither way."""
    verdicts = classify_endpoints(spark, folder).filter(F.col("endpoint").isin(TWO_SIDED))
    return suggest_from_neighbours(verdicts, Inventory(spark, folder).substance_descriptor)


READ_ACROSS_SQL = f"""
WITH r AS (
  SELECT v.subs_id, v.endpoint, v.verdict, d.descriptors AS x
  FROM ({CLASSIFY_ENDPOINTS_SQL}) v JOIN substance_descriptor d USING (subs_id)
  WHERE v.endpoint IN ('PBT', 'vPvB') AND len(list_filter(d.descriptors, lambda v: isfinite(v))) = 8
    AND len(d.descriptors) = 8),
n AS (
  SELECT q.subs_id, q.endpoint, c.subs_id AS other, c.verdict, list_distance(q.x, c.x) AS away,
         row_number() OVER (PARTITION BY q.subs_id, q.endpoint ORDER BY list_distance(q.x, c.x), c.subs_id) AS nth
  FROM r q JOIN r c ON c.endpoint = q.endpoint AND c.verdict IN ('YES', 'NO')
  WHERE q.verdict NOT IN ('YES', 'NO'))
SELECT subs_id, endpoint,
       CASE WHEN 2 * count(*) FILTER (verdict = 'YES') >= count(*) THEN 'YES' ELSE 'NO' END AS suggested,
       min(away) AS distance, list(other ORDER BY nth) AS neighbours
FROM n WHERE nth <= 5 GROUP BY subs_id, endpoint"""
