"""Small-dimension lookups, level tables and dimension numbering.

``regulation_dimension`` holds every small dimension in one ``(dimension, id, name)``
table. Lookups against it are broadcast, but only after a size check: a dimension over
``MAX_BROADCAST_ROWS`` is left to the planner (a shuffle join, or AQE's own runtime
broadcast), so a dimension that grows with the data never floods executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemledger.operators.numbering import number_rows

MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_CHARACTERS = 500_000_000

# The four regulation hierarchy dimensions and the level tag each gets.
HIERARCHY_LEVELS = [
    ("general_regulation", "general"),
    ("specific_regulation", "specific"),
    ("subspecific_regulation", "subspecific"),
    ("special_cases_regulation", "special_cases"),
]


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``MAX_BROADCAST_CHARACTERS`` of text; reads
    at most one row more."""
    texts = [F.coalesce(F.length(f.name), F.lit(0)) for f in df.schema if f.dataType.typeName() == "string"]
    size = F.coalesce(F.sum(sum(texts, F.lit(0))), F.lit(0))
    rows, characters = df.limit(max_rows + 1).agg(F.count(F.lit(1)), size).first()
    return rows <= max_rows and characters <= MAX_BROADCAST_CHARACTERS


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it is small; otherwise it is returned unchanged and the
    planner picks a shuffle join."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def dimension(dims: DataFrame, name: str) -> DataFrame:
    """``(id, name)`` rows of one dimension; duplicate ids (exact copies) collapse."""
    return (
        dims.filter(F.col("dimension") == name)
        .select("id", "name")
        .dropDuplicates(["id"])
    )


class Dimensions:
    """The dimension table with its size checked once.

    Every lookup cut from a small dimension table is broadcast; a large one is left to
    the planner.
    """

    def __init__(self, dims: DataFrame, max_rows: int = MAX_BROADCAST_ROWS):
        if isinstance(dims, Dimensions):
            self.df, self.small = dims.df, dims.small
        else:
            self.df = dims
            self.small = is_small(dims, max_rows)

    def table(self, name: str) -> DataFrame:
        t = dimension(self.df, name)
        return F.broadcast(t) if self.small else t

    def lookup(self, name: str, key: str, value: str) -> DataFrame:
        return self.table(name).select(F.col("id").alias(key), F.col("name").alias(value))


def as_dimensions(dims) -> Dimensions:
    return dims if isinstance(dims, Dimensions) else Dimensions(dims)


def lookup(dims, name: str, key: str, value: str) -> DataFrame:
    """A broadcast-checked ``(key, value)`` table for decoding one level column."""
    return as_dimensions(dims).lookup(name, key, value)


def decode(df: DataFrame, dims, level_col: str, dim_name: str, out: str) -> DataFrame:
    """Left-join a level column to its dimension name; null or unknown ids give null."""
    key = f"_k_{out}"
    return df.join(lookup(dims, dim_name, key, out), F.col(level_col) == F.col(key), "left").drop(key)


def scan_dimension(dims: DataFrame, name: str) -> DataFrame:
    """One dimension as an ``(id, name)`` table, rows unchanged."""
    return dims.filter(F.col("dimension") == name).select("id", "name")


def regulation_levels(dims: DataFrame) -> DataFrame:
    """The four hierarchy dimensions tagged by level: ``(level, id, name)``."""
    tag = F.create_map(*[x for pair in HIERARCHY_LEVELS for x in (F.lit(pair[0]), F.lit(pair[1]))])
    return (
        dims.filter(F.col("dimension").isin([d for d, _ in HIERARCHY_LEVELS]))
        .select(tag[F.col("dimension")].alias("level"), "id", "name")
    )


def build_dimension(values: DataFrame, value_col: str) -> DataFrame:
    """Number the distinct non-empty values from 1 in binary order: ``(id, name)``."""
    distinct = (
        values.select(F.col(value_col).alias("name"))
        .filter(F.col("name").isNotNull() & (F.col("name") != ""))
        .distinct()
    )
    return number_rows(distinct, [F.col("name")], id_col="id", start=1).select("id", "name")


def max_id(df: DataFrame, col: str = "id") -> int:
    """Largest id of a table (0 when empty): one aggregated scalar, not the table."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def extend_dimension(existing: DataFrame, values: DataFrame, value_col: str) -> DataFrame:
    """Existing ``(id, name)`` rows plus unseen non-empty values numbered from ``max(id)+1``
    in binary order of the value."""
    unseen = (
        values.select(F.col(value_col).alias("name"))
        .filter(F.col("name").isNotNull() & (F.col("name") != ""))
        .distinct()
        .join(existing.select("name"), "name", "left_anti")
    )
    added = number_rows(unseen, [F.col("name")], id_col="id", start=max_id(existing) + 1)
    return existing.select("id", "name").unionByName(added.select("id", "name"))
