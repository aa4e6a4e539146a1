"""Training-set jobs over an inventory folder: each takes (spark, folder).

The labelled set is the CMR label of every CAS-linked structure's substance; the jobs
split it, rebalance it and map resampled keys back to full rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemledger.operators import datasets as D
from chemledger.operators import neighbours as N
from chemledger.session import warehouse_dir
from chemledger.sources.snapshots import publish, read_snapshot
from chemledger.sources.tables import Inventory

LABEL_SCHEMA = ("subs_id bigint, cas string, name string, mol_formula string, structure string, "
                "endpoint string, activity int")


def activity_labels(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    return D.activity_labels(inv.substance, inv.substance_structure, inv.chem_id,
                             inv.endpoint_annotation)


def labelled(spark: SparkSession, folder: str, endpoint: str = "cmr") -> DataFrame:
    return D.labelled_set(activity_labels(spark, folder), endpoint)


def partition_by_activity(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Write the labels as one folder per endpoint and activity value; returns what was written.

    Rows are spread by substance too, so that several tasks write a large class.
    """
    labels = activity_labels(spark, folder)
    path = publish(labels.repartition("endpoint", "activity", "subs_id"), out_root or warehouse_dir(spark),
                   "activity_sets", partition_by=["endpoint", "activity"])
    written = read_snapshot(spark, path)
    return written.select("subs_id", "cas", "name", "mol_formula", "structure", "endpoint",
                          F.col("activity").cast("int").alias("activity"))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return D.stratified_split(labelled(spark, folder), 0.8, 0.2, seed=42)


def undersample(spark: SparkSession, folder: str) -> DataFrame:
    return D.undersample(labelled(spark, folder), seed=0)


def oversample(spark: SparkSession, folder: str) -> DataFrame:
    return D.oversample(labelled(spark, folder), seed=0)


def replicate_class(spark: SparkSession, folder: str, cls: int = 1, times: int = 2) -> DataFrame:
    return D.replicate_class(labelled(spark, folder), cls, times)


def reattach_resampled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the CMR labels for every key of the class-replicated set."""
    labels = activity_labels(spark, folder)
    keys = D.replicate_class(D.labelled_set(labels, "cmr"), 1, 2)
    rows = labels.filter(F.col("endpoint") == "cmr").select("subs_id", "cas", "name", "structure",
                                                             "activity")
    return D.reattach(keys, rows)


def prepare_training_sets(spark: SparkSession, folder: str, correction: str = "subsampling") -> DataFrame:
    return D.prepare_training_sets(labelled(spark, folder), 0.8, 0.2, correction)


def smote_enn(spark: SparkSession, folder: str) -> DataFrame:
    """SMOTE-ENN on the CMR labels over the substances' molecular descriptors. Substances without
    complete descriptors are left out."""
    described = Inventory(spark, folder).substance_descriptor.select("subs_id", F.col("descriptors").alias("features"))
    return N.smote_enn(labelled(spark, folder).join(described, "subs_id"), k_smote=5, k_enn=3, seed=0)


def multi_endpoint_split(spark: SparkSession, folder: str) -> DataFrame:
    """One split of the structures for the models of all endpoints. Substances that share a
    structure share its labels: 1 if any of them is active."""
    active = lambda e: F.coalesce(F.max(F.when(F.col("endpoint") == e, F.col("activity"))), F.lit(0)).cast("int").alias(e)
    molecules = activity_labels(spark, folder).groupBy("structure").agg(*map(active, D.LABEL_ENDPOINTS))
    return D.multi_label_split(molecules, D.LABEL_ENDPOINTS, 0.8, seed=42)


# Expected-result SQL (DuckDB dialect) for the jobs whose result is fixed.
ACTIVITY_LABELS_SQL = """
WITH b AS (
  SELECT s.id AS subs_id, c.name AS cas, coalesce(s.preferred_name, s.class_name) AS name,
         s.mol_formula, ss.structure, a.cmr, a.pbt, a.vpvb, a.endocrine_disruptor
  FROM substance_structure ss
  JOIN chem_id c ON c.id = ss.chem_id AND c.chem_type_id = 1
  JOIN substance s ON s.id = ss.subs_id
  LEFT JOIN endpoint_annotation a ON a.subs_id = ss.subs_id
  WHERE ss.structure IS NOT NULL),
u AS (
  SELECT subs_id, cas, name, mol_formula, structure, 'cmr' AS endpoint, cmr AS v FROM b
  UNION ALL SELECT subs_id, cas, name, mol_formula, structure, 'pbt', pbt FROM b
  UNION ALL SELECT subs_id, cas, name, mol_formula, structure, 'vpvb', vpvb FROM b
  UNION ALL SELECT subs_id, cas, name, mol_formula, structure, 'endocrine_disruptor', endocrine_disruptor FROM b)
SELECT subs_id, cas, name, mol_formula, structure, endpoint,
       CAST(CASE WHEN v IN ('YES', 'Pending') THEN 1 ELSE 0 END AS INTEGER) AS activity
FROM u"""

PARTITION_BY_ACTIVITY_SQL = ACTIVITY_LABELS_SQL

_LABELLED_SQL = f"""
SELECT subs_id, CAST(max(activity) AS INTEGER) AS activity FROM ({ACTIVITY_LABELS_SQL})
WHERE endpoint = 'cmr' GROUP BY subs_id"""

STRATIFIED_SPLIT_SQL = f"""
WITH l AS ({_LABELLED_SQL}),
n AS (SELECT count(*) AS n, CAST(floor(0.8 * count(*)) AS BIGINT) AS tr,
             CAST(ceil(0.2 * count(*)) AS BIGINT) AS te FROM l),
c AS (SELECT activity, count(*) AS nc FROM l GROUP BY activity),
q AS (SELECT c.activity, c.nc,
             (n.tr * c.nc) // n.n AS tr_base, (n.tr * c.nc) % n.n AS tr_rem,
             (n.te * c.nc) // n.n AS te_base, (n.te * c.nc) % n.n AS te_rem,
             n.tr, n.te
      FROM c, n),
q2 AS (SELECT *, row_number() OVER (ORDER BY tr_rem DESC, activity) AS tr_ord,
              row_number() OVER (ORDER BY te_rem DESC, activity) AS te_ord,
              tr - sum(tr_base) OVER () AS tr_left, te - sum(te_base) OVER () AS te_left
       FROM q),
q3 AS (SELECT activity, tr_base + CASE WHEN tr_ord <= tr_left THEN 1 ELSE 0 END AS trq,
              te_base + CASE WHEN te_ord <= te_left THEN 1 ELSE 0 END AS teq FROM q2),
r AS (SELECT l.*, row_number() OVER (PARTITION BY activity ORDER BY md5('42:' || CAST(subs_id AS VARCHAR)), subs_id) - 1 AS rk
      FROM l)
SELECT r.subs_id, r.activity, CASE WHEN r.rk < q3.trq THEN 'train' ELSE 'test' END AS split
FROM r JOIN q3 USING (activity)
WHERE r.rk < q3.trq + q3.teq"""

REPLICATE_CLASS_SQL = f"""
WITH l AS ({_LABELLED_SQL})
SELECT subs_id, activity FROM l
UNION ALL SELECT subs_id, activity FROM l WHERE activity = 1"""

REATTACH_RESAMPLED_ROWS_SQL = f"""
WITH k AS ({REPLICATE_CLASS_SQL}),
a AS (SELECT subs_id, cas, name, structure, activity FROM ({ACTIVITY_LABELS_SQL}) WHERE endpoint = 'cmr')
SELECT a.subs_id, a.cas, a.name, a.structure, a.activity FROM k JOIN a ON a.subs_id = k.subs_id"""

UNDERSAMPLE_SQL = f"""
WITH l AS ({_LABELLED_SQL}),
m AS (SELECT min(n) AS n FROM (SELECT count(*) AS n FROM l GROUP BY activity)),
r AS (SELECT subs_id, activity,
             row_number() OVER (PARTITION BY activity ORDER BY md5('0:' || CAST(subs_id AS VARCHAR)), subs_id) - 1 AS rk
      FROM l)
SELECT subs_id, activity FROM r WHERE rk < (SELECT n FROM m)"""

PREPARE_TRAINING_SETS_SQL = f"""
WITH s AS ({STRATIFIED_SPLIT_SQL}),
m AS (SELECT split, min(n) AS n FROM (SELECT split, activity, count(*) AS n FROM s GROUP BY split, activity)
      GROUP BY split),
r AS (SELECT subs_id, activity, split,
             row_number() OVER (PARTITION BY split, activity
                                ORDER BY md5('0:' || CAST(subs_id AS VARCHAR)), subs_id) - 1 AS rk
      FROM s)
SELECT r.subs_id, r.activity, r.split FROM r JOIN m USING (split) WHERE r.rk < m.n"""

OVERSAMPLE_SQL = f"""
WITH l AS ({_LABELLED_SQL}),
c AS (SELECT activity, count(*) AS n FROM l GROUP BY activity),
mx AS (SELECT max(n) AS m FROM c),
d AS (SELECT c.activity, c.n, unnest(range(mx.m - c.n)) AS j FROM c, mx WHERE mx.m > c.n),
dr AS (SELECT activity,
              CAST(('0x' || substr(md5('0:' || CAST(activity AS VARCHAR) || ':' || CAST(j AS VARCHAR)), 1, 15))
                   AS BIGINT) % n AS rk
       FROM d),
r AS (SELECT subs_id, activity,
             row_number() OVER (PARTITION BY activity ORDER BY md5('0:' || CAST(subs_id AS VARCHAR)), subs_id) - 1 AS rk
      FROM l)
SELECT subs_id, activity FROM l
UNION ALL
SELECT r.subs_id, r.activity FROM dr JOIN r USING (activity, rk)"""

_MD5_BITS = "CAST(('0x' || substr(md5({}), 1, 15)) AS BIGINT)"

SMOTE_ENN_SQL = f"""
WITH l AS ({_LABELLED_SQL}),
b AS (SELECT l.subs_id, l.activity, d.descriptors AS x FROM l JOIN substance_descriptor d USING (subs_id)
      WHERE len(d.descriptors) > 0 AND len(list_filter(d.descriptors, lambda v: isfinite(v))) = len(d.descriptors)),
rk AS (SELECT *, row_number() OVER (PARTITION BY activity ORDER BY subs_id) - 1 AS r FROM b),
cnt AS (SELECT activity, count(*) AS n FROM b GROUP BY activity),
mx AS (SELECT max(n) AS m FROM cnt),
d AS (SELECT c.activity, c.n, unnest(range(mx.m - c.n)) AS j FROM cnt c, mx WHERE mx.m > c.n AND c.n >= 2),
dr AS (SELECT activity,
              {_MD5_BITS.format("'0:row:' || CAST(activity AS VARCHAR) || ':' || CAST(j AS VARCHAR)")} % n AS r,
              {_MD5_BITS.format("'0:neighbour:' || CAST(activity AS VARCHAR) || ':' || CAST(j AS VARCHAR)")}
                % least(5, n - 1) + 1 AS nth,
              CAST({_MD5_BITS.format("'0:gap:' || CAST(activity AS VARCHAR) || ':' || CAST(j AS VARCHAR)")} AS DOUBLE)
                / 1152921504606846976.0 AS gap
       FROM d),
near AS (SELECT q.activity, q.r, c.x, row_number() OVER (PARTITION BY q.activity, q.r
                ORDER BY list_distance(q.x, c.x), c.r) AS nth
         FROM rk q JOIN rk c ON c.activity = q.activity AND c.r <> q.r
         WHERE (q.activity, q.r) IN (SELECT (activity, r) FROM dr)),
syn AS (SELECT CAST(NULL AS BIGINT) AS subs_id, dr.activity,
               list_transform(list_zip(rk.x, near.x), lambda p: p[1] + dr.gap * (p[2] - p[1])) AS x, true AS synthetic
        FROM dr JOIN rk USING (activity, r) JOIN near USING (activity, r, nth)),
every AS (SELECT *, row_number() OVER (ORDER BY activity, x, synthetic, subs_id) AS id
          FROM (SELECT subs_id, activity, x, false AS synthetic FROM b UNION ALL SELECT * FROM syn)),
three AS (SELECT q.id, c.activity, row_number() OVER (PARTITION BY q.id ORDER BY list_distance(q.x, c.x), c.id) AS nth
          FROM every q JOIN every c ON c.id <> q.id),
other AS (SELECT DISTINCT e.id FROM three t JOIN every e USING (id) WHERE t.nth <= 3 AND t.activity <> e.activity)
SELECT subs_id, activity, x AS features, synthetic FROM every WHERE id NOT IN (SELECT id FROM other)"""
