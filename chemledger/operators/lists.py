"""Preparing raw lists: order-aware fills, identifier splitting, validation, filters.

Order-sensitive steps take the explicit ``ord`` column; carry-forward over the whole
list runs bucketed (see ``numbering``), never as one global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemledger.operators.dimensions import decode
from chemledger.operators.numbering import carry_forward

# Identifier patterns: CAS, EC and Index numbers (no check digit is tested).
CAS_PATTERN = r"[0-9]{1,7}-[0-9]{2}-[0-9]"
EC_PATTERN = r"[0-9]{1,3}-[0-9]{3}-[0-9]"
INDEX_PATTERN = r"[0-9]{1,3}-[0-9]{1,3}-[0-9]{2}-[0-9A-Z]"

# Text removed from identifier cells before splitting.
SEVERAL_OTHERS = " and several other"


def fill_class_names(df: DataFrame, order: str = "ord", class_col: str = "class_name",
                     name_col: str = "preferred_name") -> DataFrame:
    """Fill a missing class from the latest earlier row that has both class and name.

    A class-only row keeps its class but does not pass it on; rows without a name are
    filled too.
    """
    both = F.when(F.col(class_col).isNotNull() & F.col(name_col).isNotNull(), F.col(class_col))
    carried = carry_forward(df, [F.col(order)], both, "_class_before")
    return carried.withColumn(class_col, F.coalesce(F.col(class_col), F.col("_class_before"))) \
        .drop("_class_before")


def explode_identifier_list(df: DataFrame, cell: str = "cas_number",
                            keep: tuple[str, ...] = ("ord", "class_name", "preferred_name")) -> DataFrame:
    """One row per identifier of a list cell: ``(<keep>, pos, identifier)``.

    Deletes ' and several other' and apostrophes, splits on '/' and ',', trims spaces and
    drops empty pieces; a null or empty cell gives one row with a null identifier.
    """
    cleaned = F.replace(F.replace(F.col(cell), F.lit(SEVERAL_OTHERS), F.lit("")), F.lit("'"), F.lit(""))
    pieces = F.filter(F.transform(F.split(cleaned, "[/,]"), lambda x: F.trim(x)), lambda x: x != "")
    pieces = F.when(F.coalesce(F.size(pieces), F.lit(0)) > 0, pieces).otherwise(
        F.array(F.lit(None).cast("string")))
    return df.select(*keep, F.posexplode(pieces).alias("pos", "identifier")).select(
        keep[0], "pos", *keep[1:], "identifier")


def substance_cas_pairs(sheet: DataFrame, id_col: str = "row_ord", cell: str = "casr_number") -> DataFrame:
    """The CAS numbers each hazard-sheet row declares: ``(subs_id, pos, cas)``."""
    pieces = F.filter(F.split(F.col(cell), r"\s+"), lambda x: x != "")
    return sheet.filter(F.col(cell).isNotNull()).select(
        F.col(id_col).alias("subs_id"), F.posexplode(pieces).alias("pos", "cas"))


def split_terms(col: Column) -> Column:
    """Split a comma list into trimmed terms, dropping the first '-' of a longer list."""
    items = F.transform(F.split(F.replace(col, F.lit("'"), F.lit("")), ","), lambda x: F.trim(x))
    first_dash = F.array_position(items, "-")
    drop_one = F.filter(items, lambda x, i: i != first_dash - 1)
    return F.when((F.size(items) >= 2) & (first_dash > 0), drop_one).otherwise(items)


def split_multivalue(df: DataFrame, cell: str = "original_annotation",
                     keep: tuple[str, ...] = ("synonym", "source_name", "original_annotation")) -> DataFrame:
    """One row per term of a comma-list cell; null cells give nothing."""
    return df.filter(F.col(cell).isNotNull()).select(
        *keep, F.posexplode(split_terms(F.col(cell))).alias("pos", "term"))


def exclude_sources(df: DataFrame, marker: str, source_col: str = "source_name") -> DataFrame:
    """Drop rows whose source contains ``marker`` (case-sensitive); null sources stay."""
    return df.filter(~F.coalesce(F.col(source_col).contains(marker), F.lit(False)))


def identifier_valid(name: Column, kind: Column) -> Column:
    """True when ``name`` holds a match of the pattern chosen by the kind's name."""
    k = F.lower(kind)
    return (
        F.when(k.contains("cas"), name.rlike(CAS_PATTERN))
        .when(k.contains("ec"), name.rlike(EC_PATTERN))
        .when(k.contains("index"), name.rlike(INDEX_PATTERN))
    )


def validate_identifiers(chem_id: DataFrame, dims) -> DataFrame:
    """Each stored identifier flagged valid or not for its declared kind."""
    df = decode(chem_id.select("id", "name", "chem_type_id"), dims, "chem_type_id", "chem_type", "kind")
    return df.select("id", "name", "kind",
                     F.coalesce(identifier_valid(F.col("name"), F.col("kind")), F.lit(False)).alias("valid"))


def normalise_missing(df: DataFrame, marker: str = "nan") -> DataFrame:
    """Every string cell equal to the textual missing marker becomes null, in one projection."""
    out = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "string":
            out.append(F.when(F.col(f.name) == marker, F.lit(None).cast("string"))
                       .otherwise(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def seeded_order(key: Column, seed: int) -> Column:
    """Hex md5 of '<seed>:<key>': a reproducible pseudo-random order, equal in any engine."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))


def preview_rows(df: DataFrame, n: int = 10, seed: int = 42, key: str = "ord") -> DataFrame:
    """A seeded sample of n distinct rows: a top-n by hashed key, merged from per-task top-n."""
    return df.distinct().orderBy(seeded_order(F.col(key), seed), F.col(key)).limit(n)
