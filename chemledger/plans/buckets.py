"""The inventory in buckets, and what can be read from them without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemledger.schemas import INVENTORY_TABLES
from chemledger.session import warehouse_dir
from chemledger.sources.buckets import publish_bucketed
from chemledger.sources.tables import Inventory

# Tables that jobs on a bucketed inventory read besides the bucketed ones.
LOOKUPS = ["regulation_dimension", "endpoint_terms"]


def substance_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per substance, how many identifiers, structures and facts the inventory holds."""
    inv = Inventory(spark, folder)
    found = inv.substance.select(F.col("id").alias("subs_id"), "preferred_name")
    for name, column in (("chem_id", "identifiers"), ("substance_structure", "structures"), ("regulations", "facts")):
        counts = getattr(inv, name).groupBy("subs_id").agg(F.count(F.lit(1)).alias(column))
        found = found.join(counts, "subs_id", "left")
    return found.fillna(0, ["identifiers", "structures", "facts"])


def bucket_inventory(spark: SparkSession, folder: str, out_root: str | None = None,
                     buckets: int | None = None) -> DataFrame:
    """Publish the inventory in buckets of the substance id; returns ``substance_records`` of it."""
    inv = Inventory(spark, folder)
    tables = {name: getattr(inv, name) for name in [*INVENTORY_TABLES, *LOOKUPS]}
    return substance_records(spark, publish_bucketed(tables, out_root or warehouse_dir(spark), buckets))


SUBSTANCE_RECORDS_SQL = """
SELECT s.id AS subs_id, s.preferred_name, coalesce(c.n, 0) AS identifiers, coalesce(t.n, 0) AS structures,
       coalesce(r.n, 0) AS facts
FROM substance s
LEFT JOIN (SELECT subs_id, count(*) AS n FROM chem_id GROUP BY subs_id) c ON s.id = c.subs_id
LEFT JOIN (SELECT subs_id, count(*) AS n FROM substance_structure GROUP BY subs_id) t ON s.id = t.subs_id
LEFT JOIN (SELECT subs_id, count(*) AS n FROM regulations GROUP BY subs_id) r ON s.id = r.subs_id"""
