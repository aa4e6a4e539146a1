"""Cleaning rules of the regulation sheet: how the cells of each column are cut into tokens.

The rules are a table, one row per rule, so a new column or spelling habit needs no code:
``column_name`` (``*``: for columns without rules of their own), ``step`` (the order within the
column), ``action``, ``find`` and ``put``. All text is literal and case counts.

* ``replace``: put ``put``, or nothing if it is null, for every ``find``
* ``split``: cut the text at every ``find``
* ``strip``, ``strip_start``: remove the characters of ``find`` at both ends, or at the start
* ``qualifier``: a token that contains ``find`` is a heading for the terms after it

A column's rules travel with its cells as an array, and one expression applies them step by
step. The plan has the same size for any number of rules and columns. Pieces of a line are kept
apart by line feeds, which a line cannot contain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemledger.functions.text import strip_ws
from chemledger.operators.dimensions import broadcast_if_small

ANY_COLUMN = "*"


def rules_by_column(rules: DataFrame) -> DataFrame:
    """``(column_name, rules)``: each column's rules in the order of their steps. Copies of a
    rule count once; an unknown action is an error when its column is read."""
    return rules.groupBy("column_name").agg(F.array_sort(F.collect_set(
        F.struct("step", "action", "find", F.coalesce("put", F.lit("")).alias("put")))).alias("rules"))


def _each_piece(text: Column, change) -> Column:
    return F.array_join(F.transform(F.split(text, "\n"), change), "\n")


def _apply(text: Column, rule: Column) -> Column:
    find = rule["find"]
    return (
        F.when(rule["action"] == "replace", F.replace(text, find, rule["put"]))
        .when(rule["action"] == "split", F.replace(text, find, F.lit("\n")))
        .when(rule["action"] == "strip", _each_piece(text, lambda p: F.btrim(strip_ws(p), find)))
        .when(rule["action"] == "strip_start", _each_piece(text, lambda p: F.ltrim(strip_ws(p), find)))
        .when(rule["action"] == "qualifier", text)
        .otherwise(F.raise_error(F.concat(F.lit("unknown cleaning action: "), rule["action"])))
    )


def cell_tokens(cell: Column, rules: Column) -> Column:
    """The cell's tokens as ``array<struct<line, token, qualifier>>``: white space around them is
    removed, empty ones are dropped, and ``qualifier`` repeats a token that is a heading."""
    def of_line(line: Column, i: Column) -> Column:
        cleaned = F.aggregate(rules, strip_ws(line), _apply)
        pieces = F.filter(F.transform(F.split(cleaned, "\n"), strip_ws), lambda t: t != "")
        heading = lambda t: F.exists(rules, lambda r: (r["action"] == "qualifier") & F.contains(t, r["find"]))
        return F.transform(pieces, lambda t: F.struct(
            i.alias("line"), t.alias("token"), F.when(heading(t), t).alias("qualifier")))

    lines = F.split(F.replace(cell, F.lit("\r"), F.lit("")), "\n")
    return F.flatten(F.transform(lines, of_line))


def tokenize_cells(cells: DataFrame, rules: DataFrame) -> DataFrame:
    """Cleaned, ordered tokens of every cell ``(row_ord, column_name, cell)`` by the rules of its column.

    Returns ``(row_ord, column_name, pos, line, token, qualifier)``; ``pos`` counts the tokens of
    the cell from 0. Columns without rules, when there are none for ``*`` either, are only cut
    into lines.
    """
    own = rules_by_column(rules)
    # One row, or none: the rules for every other column.
    rest = own.filter(F.col("column_name") == ANY_COLUMN).select(F.col("rules").alias("_rest"))
    none = F.array().cast(own.schema["rules"].dataType)
    return (
        cells.join(broadcast_if_small(own), "column_name", "left").join(F.broadcast(rest), F.lit(True), "left")
        .select("row_ord", "column_name",
                F.posexplode(cell_tokens(F.col("cell"), F.coalesce("rules", "_rest", none))).alias("pos", "_t"))
        .select("row_ord", "column_name", "pos", "_t.line", "_t.token", "_t.qualifier")
    )
