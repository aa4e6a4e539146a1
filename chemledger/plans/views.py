"""Scan and view jobs over an inventory folder: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemledger.operators import dimensions as D
from chemledger.operators import views as W
from chemledger.session import warehouse_dir
from chemledger.sources import tables as S
from chemledger.sources.snapshots import publish, read_snapshot
from chemledger.sources.tables import Inventory


def scan_substances(spark: SparkSession, folder: str, curated: bool = False) -> DataFrame:
    return S.scan_substances(Inventory(spark, folder).substance, curated=curated)


def scan_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    return W.scan_identifiers(inv.chem_id, inv.regulation_dimension)


def scan_dimension(spark: SparkSession, folder: str, dimension: str = "general_regulation") -> DataFrame:
    return D.scan_dimension(Inventory(spark, folder).regulation_dimension, dimension)


def scan_regulations(spark: SparkSession, folder: str) -> DataFrame:
    return S.scan_regulations(Inventory(spark, folder).regulations)


def scan_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return S.scan_endpoints(Inventory(spark, folder).endpoint_annotation)


def regulation_levels(spark: SparkSession, folder: str) -> DataFrame:
    return D.regulation_levels(Inventory(spark, folder).regulation_dimension)


def substances_with_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    return W.substances_with_identifiers(inv.substance, inv.chem_id, inv.regulation_dimension)


def substances_with_structure(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    return W.substances_with_structure(inv.substance_structure, inv.substance, inv.chem_id)


def endpoints_with_names(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    return W.endpoints_with_names(inv.endpoint_annotation, inv.substance)


def modelling_view(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    return W.modelling_view(inv.substance, inv.substance_structure, inv.chem_id,
                            inv.endpoint_annotation)


def regulations_decoded(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    return W.regulations_decoded(inv.regulations, inv.substance, inv.regulation_dimension)


def regulations_per_substance(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    return W.regulations_per_substance(inv.regulations, inv.substance, inv.chem_id,
                                       inv.regulation_dimension)


def regulation_paths(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    return W.regulation_paths(inv.regulations, inv.regulation_dimension)


def registry_annotations(spark: SparkSession, folder: str) -> DataFrame:
    return W.registry_annotations(Inventory(spark, folder).registry_annotation)


def clean_registry_annotations(spark: SparkSession, folder: str) -> DataFrame:
    return W.clean_registry_annotations(
        W.registry_annotations(Inventory(spark, folder).registry_annotation))


def export_registry_annotations(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Clean the CAS-keyed registry annotations and publish them, globally sorted by CAS,
    source and annotations (nulls last), as the table that enriches substance lists."""
    cleaned = W.clean_registry_annotations(
        W.registry_annotations(Inventory(spark, folder).registry_annotation))
    path = publish(cleaned.orderBy(*W.registry_sort_order()), out_root or warehouse_dir(spark),
                   "registry_cas_annotations")
    return read_snapshot(spark, path)


def _dims_sql(name: str, alias: str) -> str:
    return f"(SELECT DISTINCT id, name FROM regulation_dimension WHERE dimension = '{name}') {alias}"


SCAN_SUBSTANCES_SQL = "SELECT id, class_name, preferred_name, mol_formula FROM substance"
SCAN_IDENTIFIERS_SQL = f"""
SELECT c.id, c.name, c.chem_type_id, c.subs_id, t.name AS kind
FROM chem_id c LEFT JOIN {_dims_sql('chem_type', 't')} ON t.id = c.chem_type_id"""
SCAN_DIMENSION_SQL = "SELECT id, name FROM regulation_dimension WHERE dimension = 'general_regulation'"
SCAN_REGULATIONS_SQL = "SELECT * FROM regulations"
SCAN_ENDPOINTS_SQL = "SELECT * FROM endpoint_annotation ORDER BY id"
REGULATION_LEVELS_SQL = """
SELECT replace(dimension, '_regulation', '') AS level, id, name FROM regulation_dimension
WHERE dimension IN ('general_regulation', 'specific_regulation', 'subspecific_regulation',
                    'special_cases_regulation')"""
SUBSTANCES_WITH_IDENTIFIERS_SQL = f"""
SELECT s.id AS subs_id, s.class_name, s.preferred_name, c.name AS chemical_identifier,
       t.name AS identifier_type
FROM substance s LEFT JOIN chem_id c ON c.subs_id = s.id
LEFT JOIN {_dims_sql('chem_type', 't')} ON t.id = c.chem_type_id"""
SUBSTANCES_WITH_STRUCTURE_SQL = """
SELECT ss.subs_id, s.class_name_curated, s.preferred_name_curated, c.name AS chemical_identifier,
       ss.structure, ss.structure_curated, ss.substance_type_id
FROM substance_structure ss LEFT JOIN chem_id c ON c.id = ss.chem_id
LEFT JOIN substance s ON s.id = ss.subs_id"""
ENDPOINTS_WITH_NAMES_SQL = """
SELECT a.id, a.subs_id, s.preferred_name, s.preferred_name_curated, a.cmr, a.pbt, a.vpvb,
       a.endocrine_disruptor
FROM endpoint_annotation a LEFT JOIN substance s ON s.id = a.subs_id"""
MODELLING_VIEW_SQL = """
SELECT s.id AS subs_id, s.class_name, s.preferred_name, c.name AS cas, s.mol_formula, ss.structure,
       a.cmr, a.pbt, a.vpvb, a.endocrine_disruptor
FROM substance s JOIN substance_structure ss ON ss.subs_id = s.id
JOIN chem_id c ON c.id = ss.chem_id
LEFT JOIN endpoint_annotation a ON a.subs_id = s.id
WHERE ss.structure IS NOT NULL AND c.chem_type_id = 1"""
REGULATIONS_DECODED_SQL = f"""
SELECT r.id, r.subs_id, s.preferred_name, co.name AS country, ty.name AS reg_type,
       g.name AS general, sp.name AS specific, ss.name AS subspecific, sc.name AS special_case,
       q.name AS qualifier, r.chem_id_name AS chemical_identifier, ct.name AS identifier_type,
       n.name AS term
FROM regulations r
LEFT JOIN substance s ON s.id = r.subs_id
LEFT JOIN {_dims_sql('regulation_country', 'co')} ON co.id = r.reg_country_id
LEFT JOIN {_dims_sql('regulation_type', 'ty')} ON ty.id = r.reg_type_id
LEFT JOIN {_dims_sql('general_regulation', 'g')} ON g.id = r.gen_reg_id
LEFT JOIN {_dims_sql('specific_regulation', 'sp')} ON sp.id = r.spec_reg_id
LEFT JOIN {_dims_sql('subspecific_regulation', 'ss')} ON ss.id = r.subspec_reg_id
LEFT JOIN {_dims_sql('special_cases_regulation', 'sc')} ON sc.id = r.special_cases_id
LEFT JOIN {_dims_sql('additional_information_regulation', 'q')} ON q.id = r.additional_information_id
LEFT JOIN {_dims_sql('chem_type', 'ct')} ON ct.id = r.chem_type_id
LEFT JOIN {_dims_sql('regulation_names', 'n')} ON n.id = r.regulation_id"""
REGULATIONS_PER_SUBSTANCE_SQL = f"""
SELECT r.id, r.subs_id, s.preferred_name, g.name AS general, sp.name AS specific,
       ss.name AS subspecific, sc.name AS special_case, q.name AS qualifier,
       c.name AS chemical_identifier, ct.name AS identifier_type, n.name AS term
FROM regulations r
LEFT JOIN substance s ON s.id = r.subs_id
LEFT JOIN chem_id c ON c.subs_id = s.id
LEFT JOIN {_dims_sql('chem_type', 'ct')} ON ct.id = c.chem_type_id
LEFT JOIN {_dims_sql('general_regulation', 'g')} ON g.id = r.gen_reg_id
LEFT JOIN {_dims_sql('specific_regulation', 'sp')} ON sp.id = r.spec_reg_id
LEFT JOIN {_dims_sql('subspecific_regulation', 'ss')} ON ss.id = r.subspec_reg_id
LEFT JOIN {_dims_sql('special_cases_regulation', 'sc')} ON sc.id = r.special_cases_id
LEFT JOIN {_dims_sql('additional_information_regulation', 'q')} ON q.id = r.additional_information_id
LEFT JOIN {_dims_sql('regulation_names', 'n')} ON n.id = r.regulation_id"""
REGULATION_PATHS_SQL = f"""
SELECT DISTINCT co.name AS country, co.id AS country_id, ty.name AS reg_type, ty.id AS reg_type_id,
       g.name AS general, g.id AS general_id, sp.name AS specific, sp.id AS specific_id,
       ss.name AS subspecific, ss.id AS subspecific_id, sc.name AS special_case,
       sc.id AS special_case_id
FROM regulations r
LEFT JOIN {_dims_sql('regulation_country', 'co')} ON co.id = r.reg_country_id
LEFT JOIN {_dims_sql('regulation_type', 'ty')} ON ty.id = r.reg_type_id
LEFT JOIN {_dims_sql('general_regulation', 'g')} ON g.id = r.gen_reg_id
LEFT JOIN {_dims_sql('specific_regulation', 'sp')} ON sp.id = r.spec_reg_id
LEFT JOIN {_dims_sql('subspecific_regulation', 'ss')} ON ss.id = r.subspec_reg_id
LEFT JOIN {_dims_sql('special_cases_regulation', 'sc')} ON sc.id = r.special_cases_id"""
REGISTRY_ANNOTATIONS_SQL = """
SELECT synonym AS cas, source_name, original_annotation, annotation, general, category
FROM registry_annotation WHERE synonym_type LIKE '%CAS%'"""
CLEAN_REGISTRY_ANNOTATIONS_SQL = f"""
SELECT replace(cas, '-,  ', '') AS cas, source_name, original_annotation, annotation, general, category
FROM (SELECT DISTINCT * FROM ({REGISTRY_ANNOTATIONS_SQL}))
WHERE cas IS NOT NULL
  AND cas NOT IN ('-', '_', '---', '—', 'Multiple CAS No. Possible') AND NOT starts_with(cas, 'NOCAS_')
  AND NOT contains(cas, '/') AND NOT contains(cas, 'nan')"""
EXPORT_REGISTRY_ANNOTATIONS_SQL = CLEAN_REGISTRY_ANNOTATIONS_SQL
