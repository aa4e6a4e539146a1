"""Declared schemas of the inventory, the registry extract and the raw sheets.

Integer ids are ``long``; ``priority`` is ``int``; everything else is text. Declaring the
schemas keeps readers from inferring types and lets Spark prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
I = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The regulation lists of the raw regulation sheet, in sheet order.
REGULATION_SHEET_COLUMNS = [
    "eu_subreg_reach_subeval_annexiii",
    "eu_subreg_reach_subeval_general_eval",
    "eu_subreg_reach_svhc_cl_preliminary",
    "eu_subreg_reach_svhc_cl_definitive",
    "eu_subreg_reach_svhc_auth_prelim_inc_annexiv",
    "eu_subreg_reach_svhc_auth_annexiv",
    "eu_subreg_reach_svhc_auth_approved",
    "eu_subreg_reach_restrictedsub_annexvii_preliminary",
    "eu_subreg_clp_preliminary_cli_reg_dossier",
    "eu_subreg_clp_preliminary_harmonised_cl",
    "eu_subreg_clp_harmonized_cl_index_num",
    "eu_subreg_clp_harmonized_cl_hazard_class",
    "eu_subreg_clp_harmonized_cl_hazard",
    "eu_subreg_clp_harmonized_cl_spec_conc_limits",
    "eu_subreg_clp_harmonized_cl_notes",
    "eu_subreg_pop_prohib_annexi_part_a",
    "eu_subreg_wfd_env_quality",
    "eu_subreg_pbt_vpvb_assess_reach",
    "eu_subreg_endocrine_dis_eu_com",
    "eu_label_clp_harmonized_cl_pictogram",
    "eu_label_clp_harmonized_cl_hazard",
    "eu_label_clp_harmonized_cl_sup_hazard",
    "sw_subclass_chemprod_ord_restrict_subs_submix",
    "gr_subclass_com_ord_restrict_subs_articles",
    "gr_subclass_chemicals_act_restrict_submix",
]

# The endpoint columns of the raw hazard sheet.
HAZARD_SHEET_COLUMNS = ["cmr", "pbt", "vpvb", "endocrine_disruptor", "sensitiser"]

REGULATION_LEVEL_COLUMNS = [
    "reg_country_id", "reg_type_id", "gen_reg_id", "spec_reg_id", "subspec_reg_id",
    "special_cases_id", "additional_information_id",
]

TABLES: dict[str, T.StructType] = {
    "substance": _struct(
        ("id", L), ("class_name", S), ("preferred_name", S), ("mol_formula", S),
        ("class_name_curated", S), ("preferred_name_curated", S), ("mol_formula_curated", S)),
    "chem_id": _struct(("id", L), ("name", S), ("chem_type_id", L), ("subs_id", L)),
    "substance_structure": _struct(
        ("id", L), ("subs_id", L), ("chem_type_id", L), ("chem_id", L), ("structure", S),
        ("structure_curated", S), ("substance_type_id", L)),
    "regulations": _struct(
        ("id", L), ("subs_id", L), ("reg_country_id", L), ("reg_type_id", L), ("gen_reg_id", L),
        ("spec_reg_id", L), ("subspec_reg_id", L), ("special_cases_id", L),
        ("additional_information_id", L), ("chem_id_name", S), ("chem_type_id", L),
        ("regulation_id", L)),
    "regulation_dimension": _struct(("dimension", S), ("id", L), ("name", S)),
    "endpoint_terms": _struct(("endpoint", S), ("term", S)),
    "endpoint_annotation": _struct(
        ("id", L), ("subs_id", L), ("cmr", S), ("pbt", S), ("vpvb", S), ("endocrine_disruptor", S)),
    "substance_list": _struct(
        ("ord", L), ("class_name", S), ("preferred_name", S), ("cas_number", S), ("smiles", S)),
    "registry_annotation": _struct(
        ("subsid", L), ("synonym", S), ("synonym_type", S), ("source_name", S),
        ("original_annotation", S), ("annotation", S), ("general", S), ("category", S)),
    "structure_lookup": _struct(("identifier", S), ("priority", I), ("smiles", S)),
    "regulation_sheet": _struct(
        ("row_ord", L), ("class_name", S), ("preferred_name", S),
        *[(c, S) for c in REGULATION_SHEET_COLUMNS]),
    "sheet_column": _struct(
        ("column_name", S), ("reg_country_id", L), ("reg_type_id", L), ("gen_reg_id", L), ("spec_reg_id", L),
        ("subspec_reg_id", L), ("special_cases_id", L)),
    "sheet_rule": _struct(("column_name", S), ("step", L), ("action", S), ("find", S), ("put", S)),
    "substance_descriptor": _struct(("subs_id", L), ("descriptors", T.ArrayType(T.DoubleType()))),
    "hazard_sheet": _struct(
        ("row_ord", L), ("class_name", S), ("preferred_name", S), ("casr_number", S),
        *[(c, S) for c in HAZARD_SHEET_COLUMNS]),
}

# Inventory tables whose ids a checkpoint records, fact table first.
INVENTORY_TABLES = ["regulations", "substance", "chem_id", "substance_structure", "endpoint_annotation"]

# Dimension names inside regulation_dimension.
DIMENSIONS = {
    "country": "regulation_country",
    "reg_type": "regulation_type",
    "general": "general_regulation",
    "specific": "specific_regulation",
    "subspecific": "subspecific_regulation",
    "special_case": "special_cases_regulation",
    "qualifier": "additional_information_regulation",
    "chem_type": "chem_type",
    "term": "regulation_names",
}

# Fact-table level column decoded by each dimension.
LEVEL_OF_DIMENSION = {
    "regulation_country": "reg_country_id",
    "regulation_type": "reg_type_id",
    "general_regulation": "gen_reg_id",
    "specific_regulation": "spec_reg_id",
    "subspecific_regulation": "subspec_reg_id",
    "special_cases_regulation": "special_cases_id",
    "additional_information_regulation": "additional_information_id",
    "chem_type": "chem_type_id",
    "regulation_names": "regulation_id",
}
