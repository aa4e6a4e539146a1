"""Inventories stored in buckets of the substance id, so that joins on it need no shuffle.

A bucketed inventory is an ordinary inventory folder whose large tables are written in
buckets: rows with equal substance ids lie in files of the same bucket number. Spark reads one
bucket of each table per task and joins or groups them by substance where they are. The number
of buckets stands in a file of the folder, so any session can open it, and every job takes
such a folder like any other.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemledger.schemas import TABLES
from chemledger.sources.snapshots import is_complete_inventory, mark_complete, new_version, read_note, write_note

# The tables kept in buckets, by the column that holds their substance id.
BUCKETED = {"substance": "id", "chem_id": "subs_id", "substance_structure": "subs_id", "regulations": "subs_id",
            "endpoint_annotation": "subs_id"}
BUCKETS_FILE = "_BUCKETS"
ROWS_PER_BUCKET = 5_000_000
# Session settings with which also joins on more columns than the substance id, and jobs that
# explode facts, such as covering, stay within buckets.
BY_BUCKET = {"spark.sql.requireAllClusterKeysForCoPartition": "false",
             "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}


def _table_name(path: str) -> str:
    return "chemledger_" + hashlib.md5(path.encode()).hexdigest()


def buckets_for(spark: SparkSession, tables: dict[str, DataFrame]) -> int:
    """At least as many buckets as the session's shuffles have partitions, more for large tables."""
    rows = max((df.count() for name, df in tables.items() if name in BUCKETED), default=0)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_PER_BUCKET + 1)


def publish_bucketed(tables: dict[str, DataFrame], root: str, buckets: int | None = None,
                     version: str | None = None) -> str:
    """Write an inventory with its large tables in buckets and return its new folder.

    Before writing, rows are brought together by substance. Adaptive execution splits a
    substance with very many rows over several tasks, each of which adds a file to its bucket.
    Rows without a substance id share one bucket.
    """
    if not tables:
        raise ValueError("nothing to publish")
    spark = next(iter(tables.values())).sparkSession
    buckets = buckets or buckets_for(spark, tables)
    folder = f"{root.rstrip('/')}/inventory/{version or new_version()}"
    for name, df in tables.items():
        path = f"{folder}/{name}.parquet"
        if name in BUCKETED:
            key = BUCKETED[name]
            (df.hint("rebalance", buckets, F.col(key)).write.format("parquet").mode("errorifexists")
             .bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(_table_name(path)))
        else:
            df.write.mode("errorifexists").parquet(path)
    write_note(spark, folder, BUCKETS_FILE, str(buckets))
    mark_complete(spark, folder)
    return folder


def open_bucketed(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """A table of a bucketed inventory, or None where the table isn't kept in buckets."""
    buckets = read_note(spark, folder, BUCKETS_FILE) if name in BUCKETED else None
    if buckets is None:
        return None
    if not is_complete_inventory(spark, folder):
        raise FileNotFoundError(f"{folder} is an incomplete inventory")
    path = f"{folder.rstrip('/')}/{name}.parquet"
    table = _table_name(path)
    if not spark.catalog.tableExists(table):  # written by another session
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES[name])
        key = BUCKETED[name]
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
                  f"INTO {int(buckets)} BUCKETS LOCATION '{path}'")
    return spark.table(table)
