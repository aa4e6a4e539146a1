"""Reports for curators over an inventory folder: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chemledger.operators import verdicts as V
from chemledger.operators.components import connected_components
from chemledger.operators.dimensions import broadcast_if_small
from chemledger.operators.ingest import uncovered_facts
from chemledger.session import materialise, warehouse_dir
from chemledger.sources.snapshots import publish_inventory
from chemledger.sources.tables import Inventory, load

CAS_NUMBER = r"^[0-9]{1,7}-[0-9]{2}-[0-9]\z"

# The dimension each level column of a fact points into.
FACT_DIMENSIONS = {
    "chem_type_id": "chem_type", "reg_country_id": "regulation_country", "reg_type_id": "regulation_type",
    "gen_reg_id": "general_regulation", "spec_reg_id": "specific_regulation",
    "subspec_reg_id": "subspecific_regulation", "special_cases_id": "special_cases_regulation",
    "additional_information_id": "additional_information_regulation", "regulation_id": "regulation_names",
}


def registry_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Substances whose verdict differs from a YES or Pending of the registry's sources for the
    same identifier text."""
    inv = Inventory(spark, folder)
    registry = (V.registry_verdicts(inv.registry_annotation, inv.endpoint_terms)
                .filter(F.col("verdict").isin("YES", "Pending"))
                .select("synonym", "endpoint", F.col("verdict").alias("registry_verdict")))
    known = inv.chem_id.select(F.col("name").alias("synonym"), "subs_id").distinct()
    stored = V.classify_endpoints(inv.substance, inv.regulations, inv.regulation_dimension, inv.endpoint_terms)
    return (registry.join(known, "synonym")
            .join(stored.withColumnRenamed("verdict", "inventory_verdict"), ["subs_id", "endpoint"])
            .filter(F.col("registry_verdict") != F.col("inventory_verdict"))
            .select("subs_id", "synonym", "endpoint", "registry_verdict", "inventory_verdict"))


def duplicate_substances(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of substances that chains of shared and alternative CAS numbers show to be one."""
    inv = Inventory(spark, folder)

    def owned(rows: DataFrame, owner: str, text: str) -> DataFrame:
        cas = F.trim(F.col(text))  # its digits after a 1, which keeps leading zeros
        return (rows.filter(cas.rlike(CAS_NUMBER) & F.col(owner).isNotNull())
                .select(F.col(owner).alias("owner"), F.concat(F.lit("1"), F.replace(cas, F.lit("-"))).cast("long").alias("cas")))

    def links(rows: DataFrame) -> DataFrame:
        """Each owner's smallest CAS number with its others; most owners have one only."""
        return (rows.select(F.min("cas").over(Window.partitionBy("owner")).alias("a"), F.col("cas").alias("b"))
                .filter(F.col("a") < F.col("b")))

    stored = owned(inv.chem_id, "subs_id", "name")
    registry = owned(inv.registry_annotation.filter(F.col("synonym_type").contains("CAS")), "subsid", "synonym")
    found = connected_components(links(stored).union(links(registry)))
    members = (stored.join(found, F.col("cas") == F.col("node"), "left")
               .select(F.col("owner").alias("subs_id"), F.coalesce("component", "cas").alias("component")).distinct())
    groups = (members.groupBy("component").agg(F.min("subs_id").alias("group_id"), F.count("subs_id").alias("members"))
              .filter(F.col("members") > 1))
    return members.join(groups, "component").select("subs_id", "group_id", "members")


def consolidate_duplicates(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Make one substance of each group of ``duplicate_substances``: the one with the smallest id.

    Identifiers, structures, stored verdicts and facts of the others move to it, and facts that
    an earlier one then covers go. All tables are published together as a new snapshot, with
    ``merged_substance`` saying which substance went into which; the input folder stays as it
    is. Returns the published facts.
    """
    inv = Inventory(spark, folder)
    merged = materialise(duplicate_substances(spark, folder).filter(F.col("subs_id") != F.col("group_id"))
                         .select("subs_id", F.col("group_id").alias("merged_into")))
    ids = broadcast_if_small(merged)

    def moved(name: str) -> DataFrame:
        rows = getattr(inv, name)
        owner = F.coalesce("merged_into", "subs_id").alias("subs_id")
        return rows.join(ids, "subs_id", "left").select(*[owner if c == "subs_id" else c for c in rows.columns])

    # Facts are shuffled as they are, so the columns that covering adds are worked out past the shuffle.
    facts = moved("regulations").repartition("subs_id", "regulation_id")
    tables = {name: moved(name) for name in ("chem_id", "substance_structure", "endpoint_annotation")}
    snapshot = publish_inventory(tables | {
        "substance": inv.substance.join(ids.withColumnRenamed("subs_id", "id"), "id", "left_anti").select(inv.substance.columns),
        "regulations": uncovered_facts(facts, F.col("id")),
        "regulation_dimension": inv.regulation_dimension,
        "merged_substance": merged,
    }, out_root or warehouse_dir(spark))
    return load(spark, snapshot, "regulations")


def dangling_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose keys point to no row: one row per table row and faulty key column."""
    inv = Inventory(spark, folder)
    dimensions = broadcast_if_small(
        inv.regulation_dimension.select("dimension", F.col("id").alias("missing_id")).distinct())

    def missing(table: str, column: str, target: DataFrame) -> DataFrame:
        rows = getattr(inv, table).select("id", F.col(column).alias("missing_id")).filter(F.col(column).isNotNull())
        # The names join the few faulty rows only: shuffled with all rows, they shrink to nothing there
        # and fill the memory of the tasks that read them.
        return (rows.join(target.select(F.col("id").alias("missing_id")), "missing_id", "left_anti")
                .select(F.lit(table).alias("table_name"), "id", F.lit(column).alias("column_name"), "missing_id"))

    def missing_levels(table: str, columns: dict[str, str]) -> DataFrame:
        keys = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(d).alias("dimension"),
                                  F.col(c).alias("missing_id")) for c, d in columns.items()])
        return (getattr(inv, table).select(F.lit(table).alias("table_name"), "id", F.explode(keys).alias("key"))
                .select("table_name", "id", "key.*").filter(F.col("missing_id").isNotNull())
                .join(dimensions, ["dimension", "missing_id"], "left_anti")
                .select("table_name", "id", "column_name", "missing_id"))

    kind = {"chem_type_id": "chem_type"}
    parts = [missing(t, "subs_id", inv.substance)
             for t in ("chem_id", "substance_structure", "regulations", "endpoint_annotation")]
    parts += [missing("substance_structure", "chem_id", inv.chem_id), missing_levels("chem_id", kind),
              missing_levels("substance_structure", kind), missing_levels("regulations", FACT_DIMENSIONS)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _missing_sql(table: str, column: str, target: str) -> str:
    return (f"SELECT '{table}' AS table_name, id, '{column}' AS column_name, {column} AS missing_id FROM {table} "
            f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {target})")


DANGLING_KEYS_SQL = "\nUNION ALL\n".join(
    [_missing_sql(t, "subs_id", "substance")
     for t in ("chem_id", "substance_structure", "regulations", "endpoint_annotation")]
    + [_missing_sql("substance_structure", "chem_id", "chem_id")]
    + [_missing_sql(t, "chem_type_id", "regulation_dimension WHERE dimension = 'chem_type'")
       for t in ("chem_id", "substance_structure")]
    + [_missing_sql("regulations", c, f"regulation_dimension WHERE dimension = '{d}'")
       for c, d in FACT_DIMENSIONS.items()])
