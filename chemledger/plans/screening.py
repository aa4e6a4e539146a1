"""What the inventory says about a raw substance list, and what merging the list changes in
its verdicts: each job takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemledger.operators import ingest as G
from chemledger.operators import lists as L
from chemledger.operators import verdicts as V
from chemledger.operators.dimensions import broadcast_if_small, dimension
from chemledger.plans.classify import VERDICT_MATRIX_SQL
from chemledger.plans.ingest import MERGE_IDENTIFIERS_SQL, _EXPLODE_WITH_SMILES_SQL, ingest
from chemledger.schemas import TABLES
from chemledger.session import materialise
from chemledger.sources.tables import Inventory, table_path


def screen_substance_list(spark: SparkSession, folder: str) -> DataFrame:
    """Each identifier of the list with the stored substance it resolves to, its hazard verdicts
    and the general regulations of its facts; all null where the inventory has no such substance.

    Nothing is added to the inventory. Only facts of listed substances are classified.
    """
    inv = Inventory(spark, folder)
    exploded = L.explode_identifier_list(inv.substance_list)
    resolved, _, _ = G.merge_identifiers(exploded, inv.substance, inv.chem_id)
    rows = materialise(resolved.select("ord", "pos", "preferred_name", "identifier", "subs_id"))
    listed = rows.select("subs_id").filter(F.col("subs_id").isNotNull()).distinct()
    known = inv.substance.join(listed.withColumnRenamed("subs_id", "id"), "id", "left_semi")
    facts = inv.regulations.join(listed, "subs_id", "left_semi")
    verdicts = V.verdict_matrix(known, facts, inv.regulation_dimension, inv.endpoint_terms)
    general = broadcast_if_small(dimension(inv.regulation_dimension, "general_regulation")
                                 .select(F.col("id").alias("gen_reg_id"), "name"))
    regulations = (facts.select("subs_id", "gen_reg_id").distinct().join(general, "gen_reg_id")
                   .groupBy("subs_id").agg(F.array_sort(F.collect_set("name")).alias("_names")))
    known_rows = verdicts.join(regulations, "subs_id", "left").withColumn(
        "regulations", F.coalesce("_names", F.array().cast("array<string>"))).drop("_names")
    found = known_rows.withColumnRenamed("subs_id", "_known")
    return (rows.join(found, F.col("subs_id") == F.col("_known"), "left")
            .select("ord", "pos", "preferred_name", "identifier", F.col("_known").alias("subs_id"),
                    *[c for _, c in V.MATRIX_ENDPOINTS], "regulations"))


def changed_verdicts(spark: SparkSession, folder: str, increment: str) -> DataFrame:
    """``subs_id, endpoint, old_verdict, new_verdict`` for every verdict that an increment on top of
    ``folder`` changes; a substance that it adds had none.

    The increment's rows tell which substances to classify, before and after; the rest of the
    inventory is only searched for their facts.
    """
    inv = Inventory(spark, folder)
    new = {name: spark.read.schema(TABLES[name]).parquet(table_path(increment, name))
           for name in ("substance", "regulations", "regulation_dimension")}
    touched = materialise(V.touched_substances(new["substance"], new["regulations"], new["regulation_dimension"],
                                               inv.regulations))
    ids = broadcast_if_small(touched)
    stored = materialise(inv.regulations.join(ids, "subs_id", "left_semi"))
    known = inv.substance.join(ids.withColumnRenamed("subs_id", "id"), "id", "left_semi")
    before = V.classify_endpoints(known, stored, inv.regulation_dimension, inv.endpoint_terms)
    after = V.classify_endpoints(
        known.unionByName(new["substance"]), stored.unionByName(new["regulations"]),
        inv.regulation_dimension.unionByName(new["regulation_dimension"]), inv.endpoint_terms)
    old = F.coalesce("_old", F.lit(V.VERDICT_BY_RANK[0]))
    return (after.join(before.withColumnRenamed("verdict", "_old"), ["subs_id", "endpoint"], "left")
            .filter(F.col("verdict") != old)
            .select("subs_id", "endpoint", old.alias("old_verdict"), F.col("verdict").alias("new_verdict")))


def reclassify_after_ingest(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Merge the folder's substance list into a new increment and return every verdict that it changes."""
    return changed_verdicts(spark, folder, ingest(spark, folder, out_root=out_root))


# Expected-result SQL (DuckDB dialect), with which the tests compare the job.
SCREEN_SUBSTANCE_LIST_SQL = f"""
WITH v AS ({VERDICT_MATRIX_SQL}),
x AS (SELECT i.*, e.preferred_name FROM ({MERGE_IDENTIFIERS_SQL}) i
      JOIN ({_EXPLODE_WITH_SMILES_SQL}) e ON e.ord = i.ord AND e.pos = i.pos),
g AS (SELECT r.subs_id, list_sort(list(DISTINCT d.name)) AS names
      FROM regulations r JOIN regulation_dimension d ON d.dimension = 'general_regulation' AND d.id = r.gen_reg_id
      WHERE d.name IS NOT NULL GROUP BY r.subs_id)
SELECT x.ord, x.pos, x.preferred_name, x.identifier, v.subs_id, v.cmr, v.pbt, v.vpvb, v.endocrine_disruptor,
       v.sensitiser, CASE WHEN v.subs_id IS NOT NULL THEN coalesce(g.names, []) END AS regulations
FROM x LEFT JOIN v ON v.subs_id = x.subs_id LEFT JOIN g ON g.subs_id = v.subs_id"""
