"""Readers for the inventory folder and the scans every job starts from.

A table lives at ``<folder>/<name>.parquet`` (a file or a folder of parts). All reads
declare the schema, so nothing is inferred and Catalyst prunes columns and pushes
filters down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chemledger.schemas import TABLES
from chemledger.sources.buckets import open_bucketed
from chemledger.sources.snapshots import inventory_parts


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one inventory table with its declared schema.

    A folder published as an increment holds only a merge's new rows; the table is then
    the union of the parts along its chain of base folders, read as one scan. Tables of a
    bucketed inventory are read by bucket.
    """
    parts = inventory_parts(spark, folder, name)
    if len(parts) <= 1:
        bucketed = open_bucketed(spark, parts[0].rsplit("/", 1)[0], name) if parts else None
        if bucketed is not None:
            return bucketed
        return spark.read.schema(TABLES[name]).parquet(parts[0] if parts else table_path(folder, name))
    return spark.read.schema(TABLES[name]).parquet(*parts)


class Inventory:
    """Lazy accessors for the tables of one inventory folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return load(self.spark, self.folder, name)
        raise AttributeError(name)


def scan_substances(substance: DataFrame, curated: bool = False) -> DataFrame:
    """Substances with their raw names, or with the curated twins under the same names."""
    suffix = "_curated" if curated else ""
    return substance.select(
        "id",
        F.col("class_name" + suffix).alias("class_name"),
        F.col("preferred_name" + suffix).alias("preferred_name"),
        F.col("mol_formula" + suffix).alias("mol_formula"),
    )


def scan_regulations(regulations: DataFrame) -> DataFrame:
    """The fact table with its keys undecoded."""
    return regulations.select(*TABLES["regulations"].fieldNames())


def scan_endpoints(endpoint_annotation: DataFrame) -> DataFrame:
    """Stored verdicts in id order."""
    return endpoint_annotation.select(*TABLES["endpoint_annotation"].fieldNames()).orderBy("id")


def read_substance_list(spark: SparkSession, path: str, fmt: str = "parquet",
                        order_column: str | None = "ord", **csv_options) -> DataFrame:
    """Read a raw substance list with its declared schema, rejecting nothing.

    Parquet lists carry their order column. A CSV export is read with the declared
    schema (no inference, quoted commas and multi-line cells allowed). When the export
    has no order column (``order_column=None``; columns are then class, name, CAS and
    SMILES), the order is file name then position in the file: with multi-line parsing
    each file is read whole by one task, so positions follow the file, and the numbered
    rows are checkpointed once so a retried task cannot reorder them.
    """
    schema = TABLES["substance_list"]
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        options = {"header": "true", "escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}
        options.update(csv_options)
        if order_column is None:
            body = T.StructType([f for f in schema.fields if f.name != "ord"])
            raw = spark.read.schema(body).options(**options).csv(path).select(
                "*", F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_pos"))
            from chemledger.operators.numbering import number_rows
            from chemledger.session import materialise
            df = number_rows(materialise(raw), [F.col("_file"), F.col("_pos")], "ord", start=1)
            order_column = "ord"
        else:
            df = spark.read.schema(schema).options(**options).csv(path)
    else:
        raise ValueError(f"unsupported list format {fmt!r}")
    return df.select(F.col(order_column).alias("ord"), "class_name", "preferred_name",
                     "cas_number", "smiles")
