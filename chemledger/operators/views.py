"""Decoded views of the inventory and the registry extract.

Dimension decodes are broadcast joins against the size-checked dimension table. Joins
between data-sized tables (facts to substances, substances to identifiers) are left to
the planner as shuffle joins on their keys; AQE splits skewed partitions (a few
substances carry very many facts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemledger.operators.dimensions import as_dimensions, decode

# Registry synonyms that are placeholders, not identifiers.
PLACEHOLDER_CAS = ["-", "_", "---", "—", "Multiple CAS No. Possible"]
PLACEHOLDER_CAS_PREFIX = "NOCAS_"
# Text the registry export leaves before some identifiers.
REPAIRED_PREFIX = "-,  "


def scan_identifiers(chem_id: DataFrame, dims) -> DataFrame:
    """Stored identifiers with the name of their kind."""
    return decode(chem_id.select("id", "name", "chem_type_id", "subs_id"), dims,
                  "chem_type_id", "chem_type", "kind")


def substances_with_identifiers(substance: DataFrame, chem_id: DataFrame, dims) -> DataFrame:
    """Every substance with each identifier and its kind; substances with none kept."""
    ids = decode(
        chem_id.select(F.col("subs_id").alias("_sid"), F.col("name").alias("chemical_identifier"),
                       "chem_type_id"),
        dims, "chem_type_id", "chem_type", "identifier_type")
    subs = substance.select(F.col("id").alias("subs_id"), "class_name", "preferred_name")
    return subs.join(ids, F.col("subs_id") == F.col("_sid"), "left").select(
        "subs_id", "class_name", "preferred_name", "chemical_identifier", "identifier_type")


def substances_with_structure(structure: DataFrame, substance: DataFrame, chem_id: DataFrame) -> DataFrame:
    """Every stored structure with its substance's curated names and its identifier."""
    ids = chem_id.select(F.col("id").alias("_cid"), F.col("name").alias("chemical_identifier"))
    subs = substance.select(F.col("id").alias("_sid"), "class_name_curated", "preferred_name_curated")
    return (
        structure.join(ids, F.col("chem_id") == F.col("_cid"), "left")
        .join(subs, F.col("subs_id") == F.col("_sid"), "left")
        .select("subs_id", "class_name_curated", "preferred_name_curated", "chemical_identifier",
                "structure", "structure_curated", "substance_type_id")
    )


def endpoints_with_names(endpoint_annotation: DataFrame, substance: DataFrame) -> DataFrame:
    """Stored verdicts with raw and curated substance names (null for dangling ids)."""
    subs = substance.select(F.col("id").alias("_sid"), "preferred_name", "preferred_name_curated")
    return endpoint_annotation.join(subs, F.col("subs_id") == F.col("_sid"), "left").select(
        "id", "subs_id", "preferred_name", "preferred_name_curated", "cmr", "pbt", "vpvb",
        "endocrine_disruptor")


def cas_structures(structure: DataFrame, chem_id: DataFrame) -> DataFrame:
    """Structures with non-null text tied to a CAS identifier row: ``(subs_id, cas, structure)``."""
    cas = chem_id.filter(F.col("chem_type_id") == 1).select(
        F.col("id").alias("_cid"), F.col("name").alias("cas"))
    return (
        structure.filter(F.col("structure").isNotNull())
        .join(cas, F.col("chem_id") == F.col("_cid"), "inner")
        .select("subs_id", "cas", "structure")
    )


def modelling_view(substance: DataFrame, structure: DataFrame, chem_id: DataFrame,
                   endpoint_annotation: DataFrame) -> DataFrame:
    """Substances with a CAS-linked structure and their stored verdicts (optional)."""
    subs = substance.select(F.col("id").alias("subs_id"), "class_name", "preferred_name", "mol_formula")
    verdicts = endpoint_annotation.select(
        F.col("subs_id").alias("_vsid"), "cmr", "pbt", "vpvb", "endocrine_disruptor")
    return (
        cas_structures(structure, chem_id)
        .join(subs, "subs_id", "inner")
        .join(verdicts, F.col("subs_id") == F.col("_vsid"), "left")
        .select("subs_id", "class_name", "preferred_name", "cas", "mol_formula", "structure",
                "cmr", "pbt", "vpvb", "endocrine_disruptor")
    )


_DECODES = [
    ("reg_country_id", "regulation_country", "country"),
    ("reg_type_id", "regulation_type", "reg_type"),
    ("gen_reg_id", "general_regulation", "general"),
    ("spec_reg_id", "specific_regulation", "specific"),
    ("subspec_reg_id", "subspecific_regulation", "subspecific"),
    ("special_cases_id", "special_cases_regulation", "special_case"),
    ("additional_information_id", "additional_information_regulation", "qualifier"),
    ("regulation_id", "regulation_names", "term"),
]


def _decode_levels(facts: DataFrame, dims, which: list[str]) -> DataFrame:
    for col, dim, out in _DECODES:
        if out in which:
            facts = decode(facts, dims, col, dim, out)
    return facts


def regulations_decoded(regulations: DataFrame, substance: DataFrame, dims) -> DataFrame:
    """Every fact decoded through its own identifier: one row per fact."""
    dims = as_dimensions(dims)
    names = substance.select(F.col("id").alias("_sid"), "preferred_name")
    # Names are decoded after the shuffle, which then carries only ids.
    facts = regulations.join(names, F.col("subs_id") == F.col("_sid"), "left")
    facts = _decode_levels(facts, dims, [o for _, _, o in _DECODES])
    return decode(facts, dims, "chem_type_id", "chem_type", "identifier_type").select(
        "id", "subs_id", "preferred_name", "country", "reg_type", "general", "specific",
        "subspecific", "special_case", "qualifier",
        F.col("chem_id_name").alias("chemical_identifier"), "identifier_type", "term")


def regulations_per_substance(regulations: DataFrame, substance: DataFrame, chem_id: DataFrame,
                              dims) -> DataFrame:
    """Every fact decoded, repeated once per identifier of its (existing) substance."""
    dims = as_dimensions(dims)
    names = substance.select(F.col("id").alias("_sid"), "preferred_name")
    ids = chem_id.select(F.col("subs_id").alias("_csid"), F.col("name").alias("chemical_identifier"),
                         F.col("chem_type_id").alias("_ctype"))
    # Substances meet their identifiers first, so the facts are shuffled once, and as ids only.
    identified = names.join(ids, F.col("_sid") == F.col("_csid"), "left")
    facts = regulations.select("id", "subs_id", "gen_reg_id", "spec_reg_id", "subspec_reg_id",
                               "special_cases_id", "additional_information_id", "regulation_id")
    facts = _decode_levels(facts.join(identified, F.col("subs_id") == F.col("_sid"), "left"), dims,
                           ["general", "specific", "subspecific", "special_case", "qualifier", "term"])
    return decode(facts, dims, "_ctype", "chem_type", "identifier_type").select(
        "id", "subs_id", "preferred_name", "general", "specific", "subspecific",
        "special_case", "qualifier", "chemical_identifier", "identifier_type", "term")


def regulation_paths(regulations: DataFrame, dims) -> DataFrame:
    """Distinct country, type and four-level paths in use, with names and matched ids.

    The level ids are made distinct first, so the decodes run over the few distinct
    paths rather than over every fact.
    """
    dims = as_dimensions(dims)
    levels = [
        ("reg_country_id", "regulation_country", "country", "country_id"),
        ("reg_type_id", "regulation_type", "reg_type", "reg_type_id"),
        ("gen_reg_id", "general_regulation", "general", "general_id"),
        ("spec_reg_id", "specific_regulation", "specific", "specific_id"),
        ("subspec_reg_id", "subspecific_regulation", "subspecific", "subspecific_id"),
        ("special_cases_id", "special_cases_regulation", "special_case", "special_case_id"),
    ]
    paths = regulations.select(*[F.col(c).alias(f"_p_{c}") for c, _, _, _ in levels]).distinct()
    for col, dim, name, id_out in levels:
        t = dims.table(dim).select(F.col("id").alias(id_out), F.col("name").alias(name))
        paths = paths.join(t, F.col(f"_p_{col}") == F.col(id_out), "left")
    out = []
    for _, _, name, id_out in levels:
        out += [name, id_out]
    return paths.select(*out).distinct()


def registry_annotations(registry: DataFrame) -> DataFrame:
    """Registry annotations reachable through CAS-type synonyms (repeats kept)."""
    return registry.filter(F.col("synonym_type").contains("CAS")).select(
        F.col("synonym").alias("cas"), "source_name", "original_annotation", "annotation",
        "general", "category")


def clean_registry_annotations(annotations: DataFrame) -> DataFrame:
    """Drop duplicates and placeholder or malformed CAS values; repair one prefix.

    Steps run in order; the repair may recreate duplicates, which are kept.
    """
    cas = F.col("cas")
    return (
        annotations.distinct()
        .filter(cas.isNotNull())
        .filter(~cas.isin(PLACEHOLDER_CAS) & ~cas.startswith(PLACEHOLDER_CAS_PREFIX))
        .filter(~cas.contains("/") & ~cas.contains("nan"))
        .withColumn("cas", F.replace(cas, F.lit(REPAIRED_PREFIX), F.lit("")))
    )


def registry_sort_order() -> list:
    return [F.col(c).asc_nulls_last() for c in ("cas", "source_name", "original_annotation",
                                                   "annotation")]
