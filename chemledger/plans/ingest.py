"""Merge jobs over an inventory folder: ids, entity resolution, structures, sources,
terms, links, checkpoints, rollback and the full list ingest.

Each job takes (spark, folder) where the folder holds the inventory tables, the raw
substance list and the registry extract. Jobs that publish write new snapshot folders
under the warehouse root and never modify their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemledger.operators import ingest as G
from chemledger.operators import lists as L
from chemledger.operators import views as W
from chemledger.operators.dimensions import (Dimensions, broadcast_if_small, build_dimension as _build_dimension,
                                             dimension, extend_dimension as _extend_dimension, max_id,
                                             regulation_levels)
from chemledger.operators.numbering import number_rows
from chemledger.schemas import INVENTORY_TABLES, TABLES
from chemledger.operators.selection import rows_at
from chemledger.session import materialise, warehouse_dir
from chemledger.sources.snapshots import publish, publish_increment, publish_inventory, read_snapshot
from chemledger.sources.tables import Inventory, load

# The data owner's own source, excluded before merging registry rows.
IN_HOUSE_MARKER = "Quellwerk"
# Columns of the exploded list that the merge carries along.
LIST_KEEP = ("ord", "class_name", "preferred_name", "smiles")


def _resolved_rows(inv: Inventory) -> DataFrame:
    """The list's identifiers, each with its substance and identifier id."""
    exploded = L.explode_identifier_list(inv.substance_list, keep=LIST_KEEP)
    return G.merge_identifiers(exploded, inv.substance, inv.chem_id)[0]


def _annotated(rows: DataFrame, registry: DataFrame, marker: str = IN_HOUSE_MARKER) -> DataFrame:
    """Resolved list rows joined to every cleaned registry annotation of the same CAS,
    minus the data owner's own source."""
    ann = W.clean_registry_annotations(W.registry_annotations(registry)).select(
        "cas", "source_name", "original_annotation")
    joined = rows.join(ann, rows["identifier"] == ann["cas"], "inner").drop("cas")
    return L.exclude_sources(joined, marker)


# ---------------------------------------------------------------------------------------
# Registered jobs


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    return G.assign_ids(inv.substance_list, inv.substance)


def merge_substances(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    lst = inv.substance_list
    return G.merge_substances(lst, G.assign_ids(lst, inv.substance))


def merge_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    return _resolved_rows(Inventory(spark, folder)).select("ord", "pos", "identifier", "subs_id", "chem_id")


def merge_structures(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    return G.merge_structures(_resolved_rows(inv), inv.substance_structure)


def backfill_structures(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    return G.backfill_structures(inv.chem_id, inv.substance_structure, inv.structure_lookup)


def build_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Registry source names numbered from 1 as a new dimension."""
    return _build_dimension(Inventory(spark, folder).registry_annotation, "source_name")


def extend_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The term dimension plus every unseen registry annotation term."""
    inv = Inventory(spark, folder)
    terms = L.split_multivalue(inv.registry_annotation)
    existing = dimension(inv.regulation_dimension, "regulation_names")
    return _extend_dimension(existing, terms, "term")


def match_sources(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    return G.match_sources(inv.registry_annotation, regulation_levels(inv.regulation_dimension))


def merge_sources(spark: SparkSession, folder: str, marker: str = IN_HOUSE_MARKER) -> DataFrame:
    """Each registry source (the in-house one excluded) resolved to regulation levels,
    with the names of the levels; unknown general and annex names are added first and
    flagged ``added``."""
    inv = Inventory(spark, folder)
    sources = L.exclude_sources(inv.registry_annotation, marker)
    resolved, new_levels = G.resolve_sources(sources, Dimensions(inv.regulation_dimension))
    return _with_level_names(resolved, regulation_levels(inv.regulation_dimension), new_levels)


def _with_level_names(resolved: DataFrame, levels: DataFrame, new_levels: DataFrame) -> DataFrame:
    names = broadcast_if_small(levels.withColumn("_added", F.lit(False))
                               .unionByName(new_levels.withColumn("_added", F.lit(True))))
    out = resolved
    flags = []
    for level, col in G.LEVEL_COLUMNS:
        t = names.filter(F.col("level") == level).select(
            F.col("id").alias(f"_{col}"), F.col("name").alias(f"{level}_name"),
            F.col("_added").alias(f"_{level}_added"))
        out = out.join(t, F.col(col) == F.col(f"_{col}"), "left").drop(f"_{col}")
        flags.append(F.coalesce(F.col(f"_{level}_added"), F.lit(False)))
    added = flags[0]
    for f in flags[1:]:
        added = added | f
    return out.select("source_name", "gen_reg_id", "general_name", "spec_reg_id", "specific_name",
                      "subspec_reg_id", "subspecific_name", "special_cases_id", "special_cases_name",
                      added.alias("added"))


def merge_annotations(spark: SparkSession, folder: str, marker: str = IN_HOUSE_MARKER) -> DataFrame:
    """New term rows for the annotation terms of the enriched list."""
    inv = Inventory(spark, folder)
    exploded = L.explode_identifier_list(inv.substance_list)
    ann = W.clean_registry_annotations(W.registry_annotations(inv.registry_annotation))
    rows = L.exclude_sources(
        exploded.join(ann.select("cas", "source_name", "original_annotation"),
                      exploded["identifier"] == ann["cas"], "inner"), marker)
    _, new_terms = G.merge_terms(rows, Dimensions(inv.regulation_dimension))
    return new_terms


def merge_regulation_links(spark: SparkSession, folder: str, marker: str = IN_HOUSE_MARKER) -> DataFrame:
    """New regulation facts linking list substances to their registry terms and sources,
    minus those a stored or earlier fact already covers."""
    inv = Inventory(spark, folder)
    rows = materialise(_resolved_rows(inv))
    return _links(rows, inv.registry_annotation, inv.regulations, Dimensions(inv.regulation_dimension), marker)[0]


def _links(rows: DataFrame, registry: DataFrame, regulations: DataFrame, dims: Dimensions,
           marker: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New facts for resolved list rows, with the source levels and terms that they add."""
    annotated = _annotated(rows, registry, marker)
    resolution, new_levels = G.resolve_sources(annotated, dims)
    resolution = materialise(resolution)
    term_rows, new_terms = G.merge_terms(annotated, dims)
    term_rows = materialise(term_rows.select("ord", "pos", "term_pos", "subs_id", "source_name", "regulation_id"))
    # Few sources have most rows: shuffled by source, those would meet in a few tasks.
    candidates = term_rows.join(broadcast_if_small(resolution), "source_name", "inner")
    return G.merge_links(candidates, regulations, start_id=max_id(regulations) + 1), new_levels, new_terms


def dedupe_regulation_links(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts that no earlier fact with the same substance and term covers."""
    regs = Inventory(spark, folder).regulations
    return G.uncovered_facts(regs, F.col("id")).select(*TABLES["regulations"].fieldNames())


def _inventory_tables(inv: Inventory, with_dimensions: bool = True) -> dict[str, DataFrame]:
    names = INVENTORY_TABLES + (["regulation_dimension"] if with_dimensions else [])
    return {t: getattr(inv, t) for t in names}


def high_water_marks(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Record ``max(id)`` of every inventory table and dimension, and publish the marks
    where a later rollback reads them."""
    inv = Inventory(spark, folder)
    marks = G.high_water_marks(_inventory_tables(inv, with_dimensions=False), inv.regulation_dimension)
    path = publish(marks.coalesce(1), out_root or warehouse_dir(spark), "high_water_marks")
    return read_snapshot(spark, path, "table_name string, max_id bigint")


def middle_id(table: DataFrame) -> int | None:
    """The id at position floor(n/2) (from 0) of the ascending ids, found without sorting them."""
    found = rows_at(table, [F.col("id")], {(): table.count() // 2}, [])
    return found[()][0] if found else None


def rollback_to_marks(spark: SparkSession, folder: str, mark: int | None = None,
                      out_root: str | None = None) -> DataFrame:
    """Keep the fact rows at or below the mark and publish them as a new snapshot.

    Without a mark the job takes the middle id of the table, which splits it in two.
    """
    regs = Inventory(spark, folder).regulations
    if mark is None:
        mark = middle_id(regs)
    kept = G.rollback(regs, mark)
    path = publish(kept, out_root or warehouse_dir(spark), "regulations")
    return read_snapshot(spark, path, TABLES["regulations"])


def write_inventory(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Publish the substance table with the list's new substances as a new snapshot."""
    inv = Inventory(spark, folder)
    lst = inv.substance_list
    new = G.merge_substances(lst, G.assign_ids(lst, inv.substance))
    cols = ["id", "class_name", "preferred_name", "mol_formula"]
    snapshot = inv.substance.select(*cols).unionByName(new.select(*cols))
    path = publish(snapshot, out_root or warehouse_dir(spark), "substance")
    return read_snapshot(spark, path, "id bigint, class_name string, preferred_name string, mol_formula string")


# ---------------------------------------------------------------------------------------
# Full ingest


def ingest(spark: SparkSession, folder: str, substance_list: DataFrame | None = None,
           registry: DataFrame | None = None, out_root: str | None = None,
           marker: str = IN_HOUSE_MARKER, base: dict[str, DataFrame] | None = None) -> str:
    """Merge a substance list, enriched with registry annotations, into the inventory.

    Steps: identifiers by the entity-resolution rule, and the substances it adds; supplied
    structures, then looked-up structures for new identifiers still without one; source
    levels (adding unknown general and annex names); annotation terms; and regulation
    links not covered by stored or earlier facts. Id mappings are checkpointed before
    their dependants read them.

    Stored rows never change in a merge, so only the new rows are published, as an
    increment on top of the input folder (which is never changed); the increment's folder
    is returned and reading a table there gives stored plus new rows. ``base`` replaces
    the stored tables (for instance, rolled-back tables); the result is then published
    whole.
    """
    inv = Inventory(spark, folder)
    tables = dict(base) if base else _inventory_tables(inv)
    dims_df = tables["regulation_dimension"]
    dims = Dimensions(dims_df)
    lst = substance_list if substance_list is not None else inv.substance_list
    registry = registry if registry is not None else inv.registry_annotation

    exploded = L.explode_identifier_list(lst, keep=LIST_KEEP)
    rows, new_ids, names = G.merge_identifiers(exploded, tables["substance"], tables["chem_id"])
    rows = materialise(rows)
    new_subs = G.substance_rows(G.merge_substances(lst, materialise(names)))
    cas_kind = G.kind_id(dims, "cas")
    new_chem = materialise(G.identifier_rows(new_ids, dims))

    structure = tables["substance_structure"]
    supplied = materialise(G.structure_rows(G.merge_structures(rows, structure, cas_kind_id=cas_kind)))
    structure = structure.unionByName(supplied)
    looked_up = G.structure_rows(G.backfill_structures(
        new_chem, structure, inv.structure_lookup, cas_kind_id=cas_kind))
    structure = structure.unionByName(looked_up)

    links, new_levels, new_terms = _links(rows, registry, tables["regulations"], dims, marker)

    level_dims = {lv: d for d, lv in G.HIERARCHY_LEVELS}
    new_dims = new_levels.select(
        F.create_map(*[x for k, v in level_dims.items() for x in (F.lit(k), F.lit(v))])[F.col("level")]
        .alias("dimension"), "id", "name").unionByName(
        new_terms.select(F.lit("regulation_names").alias("dimension"), "id", "name"))

    if base:
        # Rolled-back or otherwise supplied tables: publish them whole.
        out = {
            "substance": tables["substance"].unionByName(new_subs),
            "chem_id": tables["chem_id"].unionByName(new_chem),
            "substance_structure": structure,
            "regulations": tables["regulations"].unionByName(links),
            "regulation_dimension": dims_df.unionByName(new_dims),
            "endpoint_annotation": tables["endpoint_annotation"],
        }
        return publish_inventory(out, out_root or warehouse_dir(spark))
    # Stored rows never change in a merge: publish only the new rows on top of the folder.
    new = {
        "substance": new_subs,
        "chem_id": new_chem,
        "substance_structure": supplied.unionByName(looked_up),
        "regulations": links,
        "regulation_dimension": new_dims,
    }
    return publish_increment(new, folder, out_root or warehouse_dir(spark))


def inventory_summary(spark: SparkSession, before: dict[str, DataFrame], after_folder: str) -> DataFrame:
    """Rows and highest id per table before and after a merge."""
    parts = []
    for name, df in before.items():
        after = load(spark, after_folder, name)
        b = df.agg(F.count(F.lit(1)).alias("rows_before"))
        a = after.agg(F.count(F.lit(1)).alias("rows_after"),
                      F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("max_id"))
        parts.append(b.crossJoin(a).select(F.lit(name).alias("table_name"), "rows_before",
                                           "rows_after", "max_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_substance_list(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Ingest the folder's substance list and report rows per table before and after."""
    inv = Inventory(spark, folder)
    new_folder = ingest(spark, folder, out_root=out_root)
    return inventory_summary(spark, _inventory_tables(inv), new_folder)


def restart_ingest(spark: SparkSession, folder: str, stopped: dict[str, DataFrame], marks: DataFrame,
                   out_root: str | None = None) -> str:
    """Recover from a stopped ingest: roll every table of the stopped state back to the
    marks taken before it, then run the ingest again. Returns the new inventory folder."""
    mark = {r["table_name"]: int(r["max_id"]) for r in marks.collect()}
    dims_marks = {k: v for k, v in mark.items() if k not in INVENTORY_TABLES}
    base = {}
    for name, df in stopped.items():
        if name == "regulation_dimension":
            base[name] = G.rollback_dimensions(df, dims_marks)
        else:
            base[name] = G.rollback(df, mark.get(name))
    return ingest(spark, folder, out_root=out_root, base=base)


# ---------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) stating what the merge jobs return; the tests compare the
# jobs with it over the same tables.

ASSIGN_IDS_SQL = """
WITH n AS (SELECT preferred_name, min(ord) AS first FROM substance_list
           WHERE preferred_name IS NOT NULL GROUP BY preferred_name),
s AS (SELECT preferred_name, min(id) AS known FROM substance
      WHERE preferred_name IS NOT NULL GROUP BY preferred_name),
j AS (SELECT n.preferred_name, n.first, s.known FROM n LEFT JOIN s USING (preferred_name))
SELECT preferred_name, known AS id, false AS is_new FROM j WHERE known IS NOT NULL
UNION ALL
SELECT preferred_name, (SELECT coalesce(max(id), 0) FROM substance)
       + row_number() OVER (ORDER BY first) AS id, true AS is_new
FROM j WHERE known IS NULL"""

MERGE_SUBSTANCES_SQL = f"""
WITH a AS ({ASSIGN_IDS_SQL}),
c AS (SELECT preferred_name, arg_min_null(class_name, ord) AS class_name FROM substance_list
      WHERE preferred_name IS NOT NULL GROUP BY preferred_name)
SELECT a.id, c.class_name, a.preferred_name, CAST(NULL AS VARCHAR) AS mol_formula
FROM a JOIN c USING (preferred_name) WHERE a.is_new"""

_EXPLODE_WITH_SMILES_SQL = """
WITH p AS (
  SELECT ord, preferred_name, smiles,
         list_filter(list_transform(
           regexp_split_to_array(replace(replace(cas_number, ' and several other', ''), '''', ''), '[/,]'),
           lambda x: trim(x, ' ')), lambda x: x <> '') AS pieces
  FROM substance_list)
SELECT ord, CAST(u.i - 1 AS INTEGER) AS pos, preferred_name, smiles, pieces[u.i] AS identifier
FROM p, LATERAL (SELECT unnest(range(1, len(pieces) + 1)) AS i) u
WHERE pieces IS NOT NULL AND len(pieces) > 0
UNION ALL
SELECT ord, 0 AS pos, preferred_name, smiles, NULL AS identifier
FROM p WHERE pieces IS NULL OR len(pieces) = 0"""

_RESOLVED_ROWS_SQL = f"""
r AS (SELECT *, coalesce(regexp_matches(identifier, '[0-9]{{1,7}}-[0-9]{{2}}-[0-9]'), false) AS valid
      FROM ({_EXPLODE_WITH_SMILES_SQL})),
st AS (SELECT name AS identifier, min(id) AS kc, arg_min_null(subs_id, id) AS ks FROM chem_id
       WHERE name IS NOT NULL GROUP BY name),
pi AS (SELECT identifier, min(struct_pack(o := ord, p := pos)) AS first,
              min(struct_pack(o := ord, p := pos, n := preferred_name))
                FILTER (WHERE preferred_name IS NOT NULL) AS named
       FROM r WHERE valid GROUP BY identifier),
pj AS (SELECT pi.*, st.kc, st.ks FROM pi LEFT JOIN st USING (identifier)),
nw AS (SELECT identifier, named, (SELECT coalesce(max(id), 0) FROM chem_id)
              + row_number() OVER (ORDER BY first, identifier) AS nc
       FROM pj WHERE kc IS NULL AND named IS NOT NULL),
lu AS (SELECT named.n AS preferred_name, struct_pack(o := named.o, p := named.p) AS place FROM nw
       UNION ALL
       SELECT preferred_name, struct_pack(o := ord, p := pos) FROM r
       WHERE NOT valid AND preferred_name IS NOT NULL),
nm AS (SELECT lu.preferred_name, min(lu.place) AS place, min(s.id) AS known
       FROM lu LEFT JOIN substance s ON s.preferred_name = lu.preferred_name GROUP BY lu.preferred_name),
a AS (SELECT preferred_name, known AS id FROM nm WHERE known IS NOT NULL
      UNION ALL
      SELECT preferred_name, (SELECT coalesce(max(id), 0) FROM substance)
             + row_number() OVER (ORDER BY place, preferred_name) FROM nm WHERE known IS NULL),
res AS (SELECT identifier, kc AS chem, ks AS subs FROM pj WHERE kc IS NOT NULL
        UNION ALL
        SELECT nw.identifier, nw.nc, a.id FROM nw JOIN a ON a.preferred_name = nw.named.n),
m AS (SELECT r.ord, r.pos, r.identifier, r.smiles, r.preferred_name,
             CASE WHEN r.valid THEN res.subs ELSE a.id END AS subs_id,
             CASE WHEN r.valid THEN res.chem END AS chem_id
      FROM r LEFT JOIN res ON r.valid AND r.identifier = res.identifier
      LEFT JOIN a ON a.preferred_name = r.preferred_name)"""

MERGE_IDENTIFIERS_SQL = f"""
WITH {_RESOLVED_ROWS_SQL}
SELECT ord, pos, identifier, subs_id, chem_id FROM m"""

MERGE_STRUCTURES_SQL = f"""
WITH {_RESOLVED_ROWS_SQL},
c AS (SELECT ord, pos, subs_id, chem_id, smiles AS structure FROM m
      WHERE smiles IS NOT NULL AND subs_id IS NOT NULL
        AND smiles NOT IN (SELECT structure FROM substance_structure WHERE structure IS NOT NULL)),
f AS (SELECT structure, min(struct_pack(o := ord, p := pos)) AS first,
             arg_min(subs_id, struct_pack(o := ord, p := pos)) AS subs_id,
             arg_min_null(chem_id, struct_pack(o := ord, p := pos)) AS chem_id
      FROM c GROUP BY structure)
SELECT (SELECT coalesce(max(id), 0) FROM substance_structure) + row_number() OVER (ORDER BY first) AS id,
       subs_id, CAST(1 AS BIGINT) AS chem_type_id, chem_id, structure
FROM f"""

BACKFILL_STRUCTURES_SQL = """
WITH c AS (SELECT id, name, subs_id FROM chem_id
           WHERE id NOT IN (SELECT chem_id FROM substance_structure WHERE chem_id IS NOT NULL)),
b AS (SELECT identifier, arg_min(smiles, struct_pack(p := priority, s := smiles)) AS smiles
      FROM structure_lookup WHERE smiles IS NOT NULL GROUP BY identifier)
SELECT (SELECT coalesce(max(id), 0) FROM substance_structure) + row_number() OVER (ORDER BY c.id) AS id,
       c.subs_id, CAST(1 AS BIGINT) AS chem_type_id, c.id AS chem_id, b.smiles AS structure
FROM c JOIN b ON b.identifier = c.name"""

BUILD_DIMENSION_SQL = """
SELECT row_number() OVER (ORDER BY name) AS id, name
FROM (SELECT DISTINCT source_name AS name FROM registry_annotation
      WHERE source_name IS NOT NULL AND source_name <> '')"""

_SPLIT_TERMS_SQL = """
WITH a AS (
  SELECT *, list_transform(string_split(replace(original_annotation, '''', ''), ','),
                           lambda x: trim(x, ' ')) AS items
  FROM ({src}) WHERE original_annotation IS NOT NULL),
b AS (
  SELECT *, CASE WHEN len(items) >= 2 AND list_position(items, '-') IS NOT NULL
                 THEN list_concat(items[1:list_position(items, '-') - 1], items[list_position(items, '-') + 1:])
                 ELSE items END AS kept
  FROM a)
SELECT b.*, CAST(u.i - 1 AS INTEGER) AS term_pos, kept[u.i] AS term
FROM b, LATERAL (SELECT unnest(range(1, len(kept) + 1)) AS i) u"""

EXTEND_DIMENSION_SQL = f"""
WITH sm AS ({_SPLIT_TERMS_SQL.format(src='SELECT * FROM registry_annotation')}),
ex AS (SELECT DISTINCT id, name FROM regulation_dimension WHERE dimension = 'regulation_names')
SELECT id, name FROM ex
UNION ALL
SELECT (SELECT max(id) FROM ex) + row_number() OVER (ORDER BY term) AS id, term AS name
FROM (SELECT DISTINCT term FROM sm
      WHERE term IS NOT NULL AND term <> '' AND term NOT IN (SELECT name FROM ex))"""

_LEVELS_SQL = """
SELECT replace(dimension, '_regulation', '') AS level, id, name FROM regulation_dimension
WHERE dimension IN ('general_regulation', 'specific_regulation', 'subspecific_regulation',
                    'special_cases_regulation')"""

MATCH_SOURCES_SQL = f"""
WITH s AS (SELECT DISTINCT source_name FROM registry_annotation WHERE source_name IS NOT NULL),
lv AS ({_LEVELS_SQL})
SELECT s.source_name, lv.level, lv.id, lv.name FROM s JOIN lv ON contains(lower(s.source_name), lv.name)"""

_ANNOTATED_LIST_SQL = """
WITH p AS (
  SELECT ord, list_filter(list_transform(
           regexp_split_to_array(replace(replace(cas_number, ' and several other', ''), '''', ''), '[/,]'),
           lambda x: trim(x, ' ')), lambda x: x <> '') AS pieces
  FROM substance_list),
e AS (SELECT ord, pieces[u.i] AS identifier FROM p, LATERAL (SELECT unnest(range(1, len(pieces) + 1)) AS i) u
      WHERE pieces IS NOT NULL AND len(pieces) > 0),
c AS (SELECT replace(cas, '-,  ', '') AS cas, source_name, original_annotation
      FROM (SELECT DISTINCT synonym AS cas, source_name, original_annotation, annotation, general, category
            FROM registry_annotation WHERE synonym_type LIKE '%CAS%')
      WHERE cas IS NOT NULL
        AND cas NOT IN ('-', '_', '---', '—', 'Multiple CAS No. Possible') AND NOT starts_with(cas, 'NOCAS_')
        AND NOT contains(cas, '/') AND NOT contains(cas, 'nan'))
SELECT e.ord, c.source_name, c.original_annotation FROM e JOIN c ON e.identifier = c.cas
WHERE c.source_name IS NULL OR NOT contains(c.source_name, 'Quellwerk')"""

MERGE_ANNOTATIONS_SQL = f"""
WITH t AS ({_SPLIT_TERMS_SQL.format(src=_ANNOTATED_LIST_SQL)}),
ex AS (SELECT DISTINCT id, name FROM regulation_dimension WHERE dimension = 'regulation_names'),
f AS (SELECT term, min(ord) AS first FROM t
      WHERE term IS NOT NULL AND term <> '' AND term NOT IN (SELECT name FROM ex) GROUP BY term)
SELECT (SELECT max(id) FROM ex) + row_number() OVER (ORDER BY first, term) AS id, term AS name FROM f"""

DEDUPE_REGULATION_LINKS_SQL = """
SELECT * FROM regulations r
WHERE NOT EXISTS (
  SELECT 1 FROM regulations e
  WHERE e.subs_id = r.subs_id AND e.regulation_id = r.regulation_id AND e.id < r.id
    AND (r.gen_reg_id IS NULL OR r.gen_reg_id = e.gen_reg_id)
    AND (r.spec_reg_id IS NULL OR r.spec_reg_id = e.spec_reg_id)
    AND (r.subspec_reg_id IS NULL OR r.subspec_reg_id = e.subspec_reg_id)
    AND (r.special_cases_id IS NULL OR r.special_cases_id = e.special_cases_id))"""

HIGH_WATER_MARKS_SQL = """
SELECT 'regulations' AS table_name, CAST(coalesce(max(id), 0) AS BIGINT) AS max_id FROM regulations
UNION ALL SELECT 'chem_id', coalesce(max(id), 0) FROM chem_id
UNION ALL SELECT 'endpoint_annotation', coalesce(max(id), 0) FROM endpoint_annotation
UNION ALL SELECT 'substance', coalesce(max(id), 0) FROM substance
UNION ALL SELECT 'substance_structure', coalesce(max(id), 0) FROM substance_structure
UNION ALL SELECT dimension, coalesce(max(id), 0) FROM regulation_dimension GROUP BY dimension"""

ROLLBACK_TO_MARKS_SQL = """
SELECT * FROM regulations
WHERE id <= (SELECT id FROM (SELECT id, row_number() OVER (ORDER BY id) - 1 AS rk FROM regulations)
             WHERE rk = (SELECT count(*) // 2 FROM regulations))"""

WRITE_INVENTORY_SQL = f"""
SELECT id, class_name, preferred_name, mol_formula FROM substance
UNION ALL
SELECT * FROM ({MERGE_SUBSTANCES_SQL})"""

def _source_resolution_ctes(sources_sql: str) -> str:
    """CTEs resolving the distinct non-null sources of ``sources_sql`` (a query with a
    ``source_name`` column); the last one, ``srcres``, holds the four level ids and
    ``al`` holds every level name, old and new."""
    return f"""
src AS (SELECT DISTINCT source_name, lower(source_name) AS low FROM ({sources_sql}) WHERE source_name IS NOT NULL),
lv AS ({_LEVELS_SQL}),
h0 AS (SELECT DISTINCT s.source_name FROM src s JOIN lv ON contains(s.low, lv.name)),
annex AS (
  SELECT s.source_name, s.low,
         array_to_string(list_filter(regexp_split_to_array(trim(substr(s.low, strpos(s.low, ' ') + 1)), '\\s+'),
                                     lambda w: w <> ''), '_') AS key
  FROM src s WHERE s.source_name IN (SELECT source_name FROM h0) AND contains(s.low, 'annex')
    AND strpos(s.low, ' ') > 0),
new_general AS (
  SELECT 'general' AS level,
         (SELECT coalesce(max(id), 0) FROM lv WHERE level = 'general') + row_number() OVER (ORDER BY name) AS id, name
  FROM (SELECT DISTINCT low AS name FROM src WHERE source_name NOT IN (SELECT source_name FROM h0)
        AND low NOT IN (SELECT name FROM lv WHERE level = 'general'))),
new_specific AS (
  SELECT 'specific' AS level,
         (SELECT coalesce(max(id), 0) FROM lv WHERE level = 'specific') + row_number() OVER (ORDER BY name) AS id, name
  FROM (SELECT DISTINCT key AS name FROM annex WHERE key <> ''
        AND key NOT IN (SELECT name FROM lv WHERE level = 'specific'))),
new_lv AS (SELECT * FROM new_general UNION ALL SELECT * FROM new_specific),
al AS (SELECT level, id, name, false AS added FROM lv UNION ALL SELECT level, id, name, true FROM new_lv),
cands AS (
  SELECT s.source_name, a.level, a.id, a.name, 2 AS prio FROM src s JOIN al a ON contains(s.low, a.name)
  UNION ALL
  SELECT x.source_name, a.level, a.id, a.name, 0 FROM annex x JOIN al a ON a.level = 'specific' AND a.name = x.key
  UNION ALL
  SELECT s.source_name, a.level, a.id, a.name, 1 FROM src s JOIN al a ON contains('registration_dossier', a.name)
  WHERE s.source_name IN (SELECT source_name FROM h0) AND NOT contains(s.low, 'annex')
    AND contains(s.low, 'registration')),
best AS (
  SELECT source_name, level, arg_min(id, struct_pack(p := prio, l := -length(name), i := id)) AS id
  FROM cands GROUP BY source_name, level),
eq AS (
  SELECT c.source_name, min(c.id) AS id FROM cands c JOIN src s USING (source_name)
  WHERE c.level = 'general' AND c.name = s.low GROUP BY c.source_name),
srcres AS (
  SELECT s.source_name,
         coalesce(eq.id, max(CASE WHEN b.level = 'general' THEN b.id END)) AS gen_reg_id,
         CASE WHEN eq.id IS NULL THEN max(CASE WHEN b.level = 'specific' THEN b.id END) END AS spec_reg_id,
         CASE WHEN eq.id IS NULL THEN max(CASE WHEN b.level = 'subspecific' THEN b.id END) END AS subspec_reg_id,
         CASE WHEN eq.id IS NULL THEN max(CASE WHEN b.level = 'special_cases' THEN b.id END) END AS special_cases_id
  FROM src s LEFT JOIN best b USING (source_name) LEFT JOIN eq USING (source_name)
  GROUP BY s.source_name, eq.id)"""


MERGE_SOURCES_SQL = "WITH " + _source_resolution_ctes(
    "SELECT source_name FROM registry_annotation WHERE NOT contains(source_name, 'Quellwerk')") + """
SELECT r.source_name, r.gen_reg_id, g.name AS general_name, r.spec_reg_id, sp.name AS specific_name,
       r.subspec_reg_id, ss.name AS subspecific_name, r.special_cases_id, sc.name AS special_cases_name,
       coalesce(g.added, false) OR coalesce(sp.added, false) OR coalesce(ss.added, false)
         OR coalesce(sc.added, false) AS added
FROM srcres r
LEFT JOIN al g ON g.level = 'general' AND g.id = r.gen_reg_id
LEFT JOIN al sp ON sp.level = 'specific' AND sp.id = r.spec_reg_id
LEFT JOIN al ss ON ss.level = 'subspecific' AND ss.id = r.subspec_reg_id
LEFT JOIN al sc ON sc.level = 'special_cases' AND sc.id = r.special_cases_id"""

_COVERS_SQL = """e.subs_id = x.subs_id AND e.regulation_id = x.regulation_id
    AND (x.gen_reg_id IS NULL OR x.gen_reg_id = e.gen_reg_id)
    AND (x.spec_reg_id IS NULL OR x.spec_reg_id = e.spec_reg_id)
    AND (x.subspec_reg_id IS NULL OR x.subspec_reg_id = e.subspec_reg_id)
    AND (x.special_cases_id IS NULL OR x.special_cases_id = e.special_cases_id)"""

MERGE_REGULATION_LINKS_SQL = f"""
WITH {_RESOLVED_ROWS_SQL},
cl AS (SELECT replace(cas, '-,  ', '') AS cas, source_name, original_annotation
       FROM (SELECT DISTINCT synonym AS cas, source_name, original_annotation, annotation, general, category
             FROM registry_annotation WHERE synonym_type LIKE '%CAS%')
       WHERE cas IS NOT NULL
         AND cas NOT IN ('-', '_', '---', '—', 'Multiple CAS No. Possible') AND NOT starts_with(cas, 'NOCAS_')
         AND NOT contains(cas, '/') AND NOT contains(cas, 'nan')),
an AS (SELECT m.ord, m.pos, m.subs_id, cl.source_name, cl.original_annotation FROM m JOIN cl ON m.identifier = cl.cas
       WHERE cl.source_name IS NULL OR NOT contains(cl.source_name, 'Quellwerk')),
{_source_resolution_ctes("SELECT source_name FROM an")},
tt AS ({_SPLIT_TERMS_SQL.format(src='SELECT * FROM an')}),
ex AS (SELECT DISTINCT id, name FROM regulation_dimension WHERE dimension = 'regulation_names'),
ti AS (SELECT name AS term, min(id) AS rid FROM ex GROUP BY name
       UNION ALL
       SELECT term, (SELECT max(id) FROM ex) + row_number() OVER (ORDER BY first, term)
       FROM (SELECT term, min(ord) AS first FROM tt
             WHERE term IS NOT NULL AND term <> '' AND term NOT IN (SELECT name FROM ex) GROUP BY term)),
cand AS (SELECT tt.ord, tt.pos, tt.term_pos, tt.source_name, tt.subs_id, ti.rid AS regulation_id,
                s.gen_reg_id, s.spec_reg_id, s.subspec_reg_id, s.special_cases_id
         FROM tt JOIN ti ON ti.term = tt.term JOIN srcres s ON s.source_name = tt.source_name
         WHERE tt.subs_id IS NOT NULL),
dd AS (SELECT subs_id, regulation_id, gen_reg_id, spec_reg_id, subspec_reg_id, special_cases_id,
              min(struct_pack(a := CAST(ord AS BIGINT), b := CAST(pos AS BIGINT), c := CAST(term_pos AS BIGINT),
                              d := source_name, e := regulation_id)) AS o
       FROM cand GROUP BY subs_id, regulation_id, gen_reg_id, spec_reg_id, subspec_reg_id, special_cases_id),
kept AS (SELECT * FROM dd x
         WHERE NOT EXISTS (SELECT 1 FROM regulations e WHERE {_COVERS_SQL})
           AND NOT EXISTS (SELECT 1 FROM dd e WHERE e.o < x.o AND {_COVERS_SQL}))
SELECT (SELECT coalesce(max(id), 0) FROM regulations) + row_number() OVER (ORDER BY o) AS id, subs_id,
       CAST(1 AS BIGINT) AS reg_country_id, CAST(NULL AS BIGINT) AS reg_type_id, gen_reg_id, spec_reg_id,
       subspec_reg_id, special_cases_id, CAST(NULL AS BIGINT) AS additional_information_id,
       CAST(NULL AS VARCHAR) AS chem_id_name, CAST(NULL AS BIGINT) AS chem_type_id, regulation_id
FROM kept"""
