"""Raw sheets to vocabularies and fact rows.

A sheet row is a substance; each text column is one regulation (or hazard) list whose
cells hold several lines: terms, qualifier headings and CAS, EC and Index numbers.
The jobs unpivot the text columns into cells, cut each cell into ordered tokens by the
cleaning rules of its column (``profiles``), and then:

* collect per column the distinct terms, identifiers and qualifiers (vocabularies);
* give each token the latest identifier of each kind and the latest qualifier at or
  before it in its cell (a window partitioned by cell: cells are small and many);
* match tokens to a term dimension and emit fact rows with their regulation path.

The term dimension meets the tokens in an equi-join on the (lower-cased) text, never in
a loop over terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemledger.functions.text import count_upper, first_match
from chemledger.operators.dimensions import broadcast_if_small, dimension
from chemledger.operators.numbering import number_rows
from chemledger.operators.spelling import within_two_edits
from chemledger.schemas import HAZARD_SHEET_COLUMNS, REGULATION_SHEET_COLUMNS

KINDS = [("cas", 1), ("ec", 2), ("index", 3)]

# Identifier patterns of the regulation sheet (matched dots are kept).
CAS_PATTERN = r"[0-9]{1,7}-[0-9]{2}-[0-9]\.?"
EC_PATTERN = r"\.?[0-9]{1,3}-[0-9]{3}-[0-9]\.?"
INDEX_PATTERN = r"[0-9]{1,3}-[0-9]{1,3}-[0-9]{2}-[0-9A-Z]"

# Hazard-sheet identifier patterns: CAS must start the line, EC must be the whole line.
HAZARD_CAS_PATTERN = r"^[0-9]{1,6}-[0-9]{2}-[0-9]\.?"
HAZARD_EC_PATTERN = r"^[0-9]{1,3}-[0-9]{3}-[0-9]$"
# Hazard-sheet headings that set the classification of the terms after them.
HAZARD_CLASSIFICATIONS = ["Self-classification", "Harmonised C&L"]


def sheet_cells(sheet: DataFrame, columns: list[str], id_col: str = "row_ord") -> DataFrame:
    """``(row_ord, column_name, cell)`` for every non-null text cell."""
    present = [c for c in columns if c in sheet.columns]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")) for c in present])
    return (
        sheet.select(F.col(id_col).alias("row_ord"), F.explode(pairs).alias("_c"))
        .select("row_ord", "_c.column_name", "_c.cell")
        .filter(F.col("cell").isNotNull())
    )


# ---------------------------------------------------------------------------------------
# Identifiers


def raw_lines(cells: DataFrame) -> DataFrame:
    """Cell lines as written: carriage returns removed, split on line feed, from 0."""
    return cells.select("row_ord", "column_name",
                        F.posexplode(F.split(F.replace(F.col("cell"), F.lit("\r"), F.lit("")), "\n"))
                        .alias("line", "text"))


def extract_identifiers(lines: DataFrame, patterns=None) -> DataFrame:
    """Every non-overlapping match of each identifier kind in each line."""
    patterns = patterns or [("cas", CAS_PATTERN), ("ec", EC_PATTERN), ("index", INDEX_PATTERN)]
    found = F.array(*[F.struct(F.lit(k).alias("kind"), F.regexp_extract_all(F.col("text"), F.lit(p), 0)
                               .alias("m")) for k, p in patterns])
    return (
        lines.select("row_ord", "column_name", "line", F.explode(found).alias("_k"))
        .select("row_ord", "column_name", "line", "_k.kind", F.posexplode("_k.m").alias("match_no", "value"))
    )


def first_identifiers(text: Column) -> tuple[Column, Column, Column]:
    """First CAS, EC and Index match of a text; CAS or EC that only repeat part of the
    Index are dropped."""
    cas, ec, index = first_match(text, CAS_PATTERN), first_match(text, EC_PATTERN), first_match(text, INDEX_PATTERN)
    cas = F.when(index.isNotNull() & F.coalesce(index.contains(cas), F.lit(False)), None).otherwise(cas)
    ec = F.when(index.isNotNull() & F.coalesce(index.contains(ec), F.lit(False)), None).otherwise(ec)
    return cas, ec, index


def resolve_identifier_overlap(lines: DataFrame) -> DataFrame:
    """Per line with any match: the first match of each kind, overlap resolved."""
    cas, ec, index = first_identifiers(F.col("text"))
    any_match = (first_match(F.col("text"), CAS_PATTERN).isNotNull()
                 | first_match(F.col("text"), EC_PATTERN).isNotNull() | index.isNotNull())
    return lines.filter(any_match).select("row_ord", "column_name", "line", cas.alias("cas"), ec.alias("ec"),
                                          index.alias("index_number"))


def harvest_identifiers(identifiers: DataFrame) -> DataFrame:
    return identifiers.select("column_name", "kind", "value").distinct()


# ---------------------------------------------------------------------------------------
# Tokens


def carry_context(tokens: DataFrame) -> DataFrame:
    """Each token with the latest CAS, EC, Index and qualifier at or before it in its cell.

    The four are carried independently and never reset.
    """
    cas, ec, index = first_identifiers(F.col("token"))
    w = (Window.partitionBy("row_ord", "column_name").orderBy("pos")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        tokens.withColumn("_cas", cas).withColumn("_ec", ec).withColumn("_index", index)
        .select("row_ord", "column_name", "pos", "token",
                F.last("_cas", ignorenulls=True).over(w).alias("cas"),
                F.last("_ec", ignorenulls=True).over(w).alias("ec"),
                F.last("_index", ignorenulls=True).over(w).alias("index_number"),
                F.last("qualifier", ignorenulls=True).over(w).alias("qualifier"))
    )


def collapse_case_variants(terms: DataFrame, value: str = "term", by: list[str] | None = None) -> DataFrame:
    """Terms equal up to case collapse to the spelling with most capitals (ties: the
    smallest in binary order). Returns ``(<by>, term, variants)``."""
    by = list(by or [])
    distinct = terms.select(*by, F.col(value).alias("term")).distinct()
    return (
        distinct.groupBy(*by, F.lower("term").alias("_low"))
        .agg(F.min(F.struct((-count_upper(F.col("term"))).alias("_u"), F.col("term").alias("_t"))).alias("_b"),
             F.count(F.lit(1)).alias("variants"))
        .select(*by, F.col("_b._t").alias("term"), "variants")
    )


def build_vocabularies(tokens: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Per column the distinct terms, CAS, EC, Index numbers and qualifiers.

    Terms are the tokens that are not headings, not an identifier or qualifier of the
    same column, with case variants collapsed. Returns ``(column_name, kind, value)``.
    """
    ids = harvest_identifiers(identifiers)
    quals = tokens.filter(F.col("qualifier").isNotNull()).select(
        "column_name", F.lit("qualifier").alias("kind"), F.col("qualifier").alias("value")).distinct()
    excluded = ids.select("column_name", "value").unionByName(quals.select("column_name", "value"))
    candidates = (
        tokens.filter(F.col("qualifier").isNull()).select("column_name", F.col("token").alias("value")).distinct()
        .join(excluded, ["column_name", "value"], "left_anti")
    )
    terms = collapse_case_variants(candidates, "value", ["column_name"]).select(
        "column_name", F.lit("term").alias("kind"), F.col("term").alias("value"))
    return terms.unionByName(ids).unionByName(quals)


def match_tokens(context: DataFrame, names: DataFrame) -> DataFrame:
    """Tokens matched to term names ignoring case: ``regulation_id`` and stored ``term`` per match."""
    n = broadcast_if_small(names.select(F.col("id").alias("regulation_id"), F.col("name").alias("term"),
                                        F.lower("name").alias("_low")))
    return context.join(n, F.lower(F.col("token")) == F.col("_low"), "inner").drop("_low")


def sheet_facts(context: DataFrame, dims: DataFrame, paths: DataFrame) -> DataFrame:
    """What the sheet states: one row per token that equals a stored term, ignoring case, and
    identifier kind in context (CAS, EC, Index), or one row without identifier.

    The qualifier in context is looked up by name (unknown: null id). The column's path comes
    from ``paths`` ``(column_name, reg_country_id, reg_type_id, gen_reg_id, spec_reg_id,
    subspec_reg_id, special_cases_id)``; a column that isn't there has null levels. Repeats are kept.
    """
    quals = broadcast_if_small(dimension(dims, "additional_information_regulation").select(
        F.col("id").alias("additional_information_id"), F.col("name").alias("_qname")))
    kinds = F.filter(F.array(*[F.struct(F.lit(t).cast("long").alias("chem_type_id"), F.col(c).alias("chem_id_name"))
                               for c, t in [("cas", 1), ("ec", 2), ("index_number", 3)]]),
                     lambda s: s["chem_id_name"].isNotNull())
    return (
        match_tokens(context, dimension(dims, "regulation_names")).select("*", F.explode_outer(kinds).alias("_k"))
        .select("row_ord", "column_name", "pos", "regulation_id", "term", "qualifier", "_k.chem_id_name", "_k.chem_type_id")
        .join(quals, F.col("qualifier") == F.col("_qname"), "left").drop("_qname")
        .join(broadcast_if_small(paths), "column_name", "left")
    )


def extract_regulation_facts(context: DataFrame, dims: DataFrame, paths: DataFrame, start_id: int = 1) -> DataFrame:
    """``sheet_facts`` in the layout of the fact table, numbered by sheet row, column, token
    position and kind; the sheet column and the stored term come last."""
    numbered = number_rows(sheet_facts(context, dims, paths),
                           [F.col("row_ord"), F.col("column_name"), F.col("pos"), F.col("regulation_id"),
                            F.coalesce(F.col("chem_type_id"), F.lit(0))], "id", start=start_id)
    return numbered.select(
        "id", F.col("row_ord").alias("subs_id"), "reg_country_id", "reg_type_id", "gen_reg_id", "spec_reg_id",
        "subspec_reg_id", "special_cases_id", "additional_information_id", "chem_id_name", "chem_type_id",
        "regulation_id", "column_name", "term")


def unrecorded_facts(facts: DataFrame, chem_id: DataFrame, regulations: DataFrame) -> DataFrame:
    """Facts of the sheet that the inventory lacks, for every substance with the fact's identifier.

    A stored fact records one of the sheet if substance and term are equal, and so is every
    level below the type that the sheet sets. An identifier that no substance has gives a row
    without substance. Facts without identifier are left out; repeats collapse.
    """
    levels = ["gen_reg_id", "spec_reg_id", "subspec_reg_id", "special_cases_id"]
    stated = facts.filter(F.col("chem_id_name").isNotNull()).select(
        "chem_id_name", "chem_type_id", "column_name", "regulation_id", "term", *levels).distinct()
    holders = chem_id.select("subs_id", F.col("name").alias("chem_id_name"), "chem_type_id").distinct()
    stated = stated.join(holders, ["chem_id_name", "chem_type_id"], "left").alias("s")
    recorded = (F.col("s.subs_id") == F.col("r.subs_id")) & (F.col("s.regulation_id") == F.col("r.regulation_id"))
    for c in levels:
        recorded &= F.col(f"s.{c}").isNull() | (F.col(f"s.{c}") == F.col(f"r.{c}"))
    return stated.join(regulations.select("subs_id", "regulation_id", *levels).alias("r"), recorded, "left_anti").select(
        "subs_id", "chem_id_name", "chem_type_id", "column_name", "regulation_id", "term")


def suggest_repairs(tokens: DataFrame, names: DataFrame) -> DataFrame:
    """Stored terms that unknown tokens of the sheet most likely stand for.

    For every column and token that is no heading and equals no name ignoring case: all names
    at the smallest edit distance, if that is 1 or 2, and the number of the column's cells that
    hold the token.
    """
    names = names.select(F.col("id").alias("regulation_id"), "name", F.lower("name").alias("_low"))
    held = (tokens.filter(F.col("qualifier").isNull()).select("row_ord", "column_name", "token").distinct()
            .groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("cells"))
            .withColumn("text", F.lower("token"))
            .join(names.select(F.col("_low").alias("text")).distinct(), "text", "left_anti"))
    near = within_two_edits(held, names.select(F.col("_low").alias("name"))).withColumnRenamed("name", "_low")
    least = F.min("distance").over(Window.partitionBy("text"))  # a text has few names this close
    near = near.withColumn("_least", least).filter(F.col("distance") == F.col("_least"))
    return held.join(near, "text").join(names, "_low").select(
        "column_name", "token", "regulation_id", "name", "distance", "cells")


# ---------------------------------------------------------------------------------------
# Hazard sheet


def hazard_cells(sheet: DataFrame) -> DataFrame:
    return sheet_cells(sheet, HAZARD_SHEET_COLUMNS)


def tokenize_hazard_cells(cells: DataFrame) -> DataFrame:
    """Cells split on line feed, ':' and ';'; each piece trimmed, leading dashes and
    spaces removed, ``\\sas\\s?`` replaced by a space, trimmed again; empties dropped."""
    def clean(p):
        s = F.regexp_replace(p, r"^\s+|\s+$", "")
        s = F.regexp_replace(s, r"^[- ]+", "")
        s = F.regexp_replace(s, r"\sas\s?", " ")
        return F.regexp_replace(s, r"^\s+|\s+$", "")
    toks = F.filter(F.transform(F.split(F.col("cell"), "[\n:;]"), clean), lambda t: t != "")
    return cells.select("row_ord", "column_name", F.posexplode(toks).alias("pos", "token"))


def hazard_lines(cells: DataFrame) -> DataFrame:
    """Lines of hazard cells: the cell trimmed, split on line feed, each line trimmed."""
    lines = F.transform(F.split(F.regexp_replace(F.col("cell"), r"^\s+|\s+$", ""), "\n"),
                        lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return cells.select("row_ord", "column_name", F.posexplode(lines).alias("line", "text"))


def extract_identifiers_anchored(lines: DataFrame) -> DataFrame:
    return extract_identifiers(lines, [("cas", HAZARD_CAS_PATTERN), ("ec", HAZARD_EC_PATTERN),
                                       ("index", INDEX_PATTERN)])


def hazard_classification(token: Column) -> Column:
    cond = F.lit(False)
    for h in HAZARD_CLASSIFICATIONS:
        cond = cond | token.contains(h)
    return F.when(cond, token)


def build_hazard_vocabularies(tokens: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Per hazard column: classification headings, identifiers and the remaining terms
    (exact, case-sensitive). Returns ``(column_name, kind, value)``."""
    classif = tokens.filter(hazard_classification(F.col("token")).isNotNull()).select(
        "column_name", F.lit("classification").alias("kind"), F.col("token").alias("value")).distinct()
    ids = harvest_identifiers(identifiers)
    excluded = ids.select("column_name", "value").unionByName(classif.select("column_name", "value"))
    terms = (
        tokens.select("column_name", F.col("token").alias("value")).distinct()
        .join(excluded, ["column_name", "value"], "left_anti")
        .select("column_name", F.lit("term").alias("kind"), "value")
    )
    return terms.unionByName(ids).unionByName(classif)


def hazard_context(tokens: DataFrame) -> DataFrame:
    """Hazard tokens with the latest CAS, EC, Index and classification at or before them."""
    cas = first_match(F.col("token"), HAZARD_CAS_PATTERN)
    ec = F.when(F.col("token").rlike(HAZARD_EC_PATTERN), F.col("token"))
    index = first_match(F.col("token"), INDEX_PATTERN)
    w = (Window.partitionBy("row_ord", "column_name").orderBy("pos")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return tokens.select(
        "row_ord", "column_name", "pos", "token",
        F.last(cas, ignorenulls=True).over(w).alias("cas"),
        F.last(ec, ignorenulls=True).over(w).alias("ec"),
        F.last(index, ignorenulls=True).over(w).alias("index_number"),
        F.last(hazard_classification(F.col("token")), ignorenulls=True).over(w).alias("classification"))


def extract_hazard_facts(context: DataFrame, vocab: DataFrame, start_id: int = 1) -> DataFrame:
    """One wide fact per token equal (case-sensitively) to a term of its column, with the
    CAS, EC, Index and classification in context. Returns ``(id, subs_id, column_name,
    term, casr_number, ec_number, index_number, classification)``."""
    terms = vocab.filter(F.col("kind") == "term").select("column_name", F.col("value").alias("token"))
    matched = context.join(terms, ["column_name", "token"], "inner")
    numbered = number_rows(matched, [F.col("row_ord"), F.col("column_name"), F.col("pos")], "id", start=start_id)
    return numbered.select("id", F.col("row_ord").alias("subs_id"), "column_name", F.col("token").alias("term"),
                           F.col("cas").alias("casr_number"), F.col("ec").alias("ec_number"), "index_number",
                           "classification")


def regulation_cells(sheet: DataFrame) -> DataFrame:
    return sheet_cells(sheet, REGULATION_SHEET_COLUMNS)
