"""Classification jobs over an inventory folder: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemledger.operators import verdicts as V
from chemledger.operators.dimensions import max_id
from chemledger.session import warehouse_dir
from chemledger.sources.snapshots import publish, read_snapshot
from chemledger.sources.tables import Inventory
from chemledger.schemas import TABLES


def classify_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict per substance and endpoint: the flagship classification."""
    inv = Inventory(spark, folder)
    return V.classify_endpoints(inv.substance, inv.regulations, inv.regulation_dimension,
                                inv.endpoint_terms)


def endpoint_evidence(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    return V.endpoint_evidence(inv.regulations, inv.regulation_dimension, inv.endpoint_terms)


def endpoint_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    return V.endpoint_verdicts(inv.regulations, inv.regulation_dimension, inv.endpoint_terms)


def verdict_matrix(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    return V.verdict_matrix(inv.substance, inv.regulations, inv.regulation_dimension,
                            inv.endpoint_terms)


def verdict_totals(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    return V.verdict_totals(inv.substance, inv.regulations, inv.regulation_dimension,
                            inv.endpoint_terms)


def registry_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    return V.registry_verdicts(inv.registry_annotation, inv.endpoint_terms)


def merge_verdicts(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Classify the four stored endpoints, upsert into the stored verdicts and publish
    the merged table as a new snapshot; returns the published table."""
    inv = Inventory(spark, folder)
    batch = V.verdict_matrix(inv.substance, inv.regulations, inv.regulation_dimension,
                             inv.endpoint_terms, columns=V.STORED_ENDPOINTS)
    stored = inv.endpoint_annotation
    merged = V.merge_verdicts(stored, batch, start_id=max_id(stored) + 1)
    path = publish(merged, out_root or warehouse_dir(spark), "endpoint_annotation")
    return read_snapshot(spark, path, TABLES["endpoint_annotation"])


# Expected-result SQL (DuckDB dialect) stating what the classification jobs return; the tests
# compare the jobs with it over the same tables.
EVIDENCE_SQL = """
WITH dims AS (SELECT DISTINCT dimension, id, name FROM regulation_dimension),
te AS (
  SELECT DISTINCT d.id AS regulation_id, d.name AS term, t.endpoint
  FROM dims d JOIN endpoint_terms t ON d.name = t.term
  WHERE d.dimension = 'regulation_names'),
ev AS (
  SELECT r.subs_id, te.endpoint, te.term,
         g.name AS general, s.name AS specific, ss.name AS subspecific,
         sc.name AS special_case, q.name AS qualifier
  FROM regulations r
  JOIN te ON r.regulation_id = te.regulation_id
  LEFT JOIN (SELECT id, name FROM dims WHERE dimension = 'general_regulation') g ON r.gen_reg_id = g.id
  LEFT JOIN (SELECT id, name FROM dims WHERE dimension = 'specific_regulation') s ON r.spec_reg_id = s.id
  LEFT JOIN (SELECT id, name FROM dims WHERE dimension = 'subspecific_regulation') ss ON r.subspec_reg_id = ss.id
  LEFT JOIN (SELECT id, name FROM dims WHERE dimension = 'special_cases_regulation') sc ON r.special_cases_id = sc.id
  LEFT JOIN (SELECT id, name FROM dims WHERE dimension = 'additional_information_regulation') q ON r.additional_information_id = q.id),
rk AS (
  SELECT subs_id, endpoint, max(CASE
    WHEN term IN ('Not PBT', 'Not vPvB') THEN 3
    WHEN NOT (coalesce(special_case IN ('registration_dossier', 'notification'), false)
              OR coalesce(qualifier IN ('Submitted SVHC intentions', 'Withdrawn SVHC intentions and submissions', 'Amendment 2016/1179'), false))
         AND (coalesce(general IN ('clp', 'pbt_vpvb', 'endocrine_disruptors'), false)
              OR coalesce(specific IN ('svhc', 'harmonised_C&L', 'annex_vi'), false)
              OR coalesce(subspecific IN ('candidate_list', 'hazard_class'), false)) THEN 2
    WHEN coalesce(special_case IN ('registration_dossier', 'notification'), false)
         OR coalesce(qualifier IN ('Submitted SVHC intentions', 'Withdrawn SVHC intentions and submissions', 'Amendment 2016/1179'), false) THEN 1
    ELSE 0 END) AS rank
  FROM ev GROUP BY subs_id, endpoint),
cls AS (
  SELECT s.id AS subs_id, e.endpoint,
         CASE coalesce(rk.rank, 0) WHEN 3 THEN 'NO' WHEN 2 THEN 'YES' WHEN 1 THEN 'Pending'
              ELSE 'No information' END AS verdict
  FROM substance s
  CROSS JOIN (SELECT DISTINCT endpoint FROM endpoint_terms) e
  LEFT JOIN rk ON rk.subs_id = s.id AND rk.endpoint = e.endpoint)
"""

ENDPOINT_EVIDENCE_SQL = EVIDENCE_SQL + "SELECT DISTINCT * FROM ev"

ENDPOINT_VERDICTS_SQL = EVIDENCE_SQL + """
SELECT subs_id, endpoint, CASE rank WHEN 3 THEN 'NO' WHEN 2 THEN 'YES' WHEN 1 THEN 'Pending'
       ELSE 'No information' END AS verdict FROM rk"""

CLASSIFY_ENDPOINTS_SQL = EVIDENCE_SQL + "SELECT subs_id, endpoint, verdict FROM cls"

VERDICT_MATRIX_SQL = EVIDENCE_SQL + """
SELECT s.id AS subs_id,
  coalesce(max(CASE WHEN c.endpoint = 'CMR' THEN c.verdict END), 'No information') AS cmr,
  coalesce(max(CASE WHEN c.endpoint = 'PBT' THEN c.verdict END), 'No information') AS pbt,
  coalesce(max(CASE WHEN c.endpoint = 'vPvB' THEN c.verdict END), 'No information') AS vpvb,
  coalesce(max(CASE WHEN c.endpoint = 'Endocrine Disruptor' THEN c.verdict END), 'No information') AS endocrine_disruptor,
  coalesce(max(CASE WHEN c.endpoint = 'Sensitiser' THEN c.verdict END), 'No information') AS sensitiser
FROM substance s LEFT JOIN cls c ON c.subs_id = s.id
GROUP BY s.id"""

VERDICT_TOTALS_SQL = EVIDENCE_SQL + """
SELECT e.endpoint, v.verdict, count(c.subs_id) AS substances
FROM (SELECT DISTINCT endpoint FROM endpoint_terms) e
CROSS JOIN (VALUES ('YES'), ('Pending'), ('NO'), ('No information')) v(verdict)
LEFT JOIN cls c ON c.endpoint = e.endpoint AND c.verdict = v.verdict
GROUP BY e.endpoint, v.verdict"""

REGISTRY_VERDICTS_SQL = """
WITH ev AS (
  SELECT r.synonym, t.endpoint,
         CASE WHEN r.source_name IN ('SVHC', 'REACH Annex VI', 'EPA Genetox') THEN 2
              WHEN r.source_name IN ('CLP Notification', 'REACH Registration', 'REACH Annex III') THEN 1
              ELSE 0 END AS rank
  FROM registry_annotation r
  JOIN (SELECT DISTINCT endpoint, term FROM endpoint_terms) t ON r.original_annotation = t.term
  WHERE r.synonym_type LIKE '%CAS%'),
syn AS (SELECT DISTINCT synonym FROM ev),
rk AS (SELECT synonym, endpoint, max(rank) AS rank FROM ev GROUP BY synonym, endpoint)
SELECT syn.synonym, e.endpoint,
  CASE coalesce(rk.rank, 0) WHEN 2 THEN 'YES' WHEN 1 THEN 'Pending' ELSE 'No information' END AS verdict
FROM syn CROSS JOIN (SELECT DISTINCT endpoint FROM endpoint_terms) e
LEFT JOIN rk ON rk.synonym = syn.synonym AND rk.endpoint = e.endpoint"""

MERGE_VERDICTS_SQL = EVIDENCE_SQL + """,
m AS (
  SELECT s.id AS subs_id,
    coalesce(max(CASE WHEN c.endpoint = 'CMR' THEN c.verdict END), 'No information') AS cmr,
    coalesce(max(CASE WHEN c.endpoint = 'PBT' THEN c.verdict END), 'No information') AS pbt,
    coalesce(max(CASE WHEN c.endpoint = 'vPvB' THEN c.verdict END), 'No information') AS vpvb,
    coalesce(max(CASE WHEN c.endpoint = 'Endocrine Disruptor' THEN c.verdict END), 'No information') AS endocrine_disruptor
  FROM substance s LEFT JOIN cls c ON c.subs_id = s.id GROUP BY s.id)
SELECT a.id, a.subs_id,
  CASE WHEN a.cmr = 'YES' OR m.subs_id IS NULL THEN a.cmr ELSE m.cmr END AS cmr,
  CASE WHEN a.pbt = 'YES' OR m.subs_id IS NULL THEN a.pbt ELSE m.pbt END AS pbt,
  CASE WHEN a.vpvb = 'YES' OR m.subs_id IS NULL THEN a.vpvb ELSE m.vpvb END AS vpvb,
  CASE WHEN a.endocrine_disruptor = 'YES' OR m.subs_id IS NULL THEN a.endocrine_disruptor
       ELSE m.endocrine_disruptor END AS endocrine_disruptor
FROM endpoint_annotation a LEFT JOIN m ON m.subs_id = a.subs_id
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM endpoint_annotation)
         + row_number() OVER (ORDER BY m.subs_id) AS id,
       m.subs_id, m.cmr, m.pbt, m.vpvb, m.endocrine_disruptor
FROM m WHERE m.subs_id NOT IN (SELECT subs_id FROM endpoint_annotation)"""
