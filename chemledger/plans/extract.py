"""Sheet extraction jobs over an inventory folder: each takes (spark, folder).

The regulation sheet becomes tokens, vocabularies, context and fact rows; the hazard
sheet becomes tokens, vocabularies and one wide hazard fact per matched term.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemledger.operators import extract as X
from chemledger.operators.dimensions import broadcast_if_small, dimension, extend_dimension as _extend
from chemledger.operators.lists import normalise_missing
from chemledger.operators.numbering import number_rows
from chemledger.operators.profiles import tokenize_cells as tokenize
from chemledger.operators.vocabulary import associated_terms
from chemledger.schemas import HAZARD_SHEET_COLUMNS
from chemledger.session import materialise, warehouse_dir
from chemledger.sources.snapshots import publish_inventory
from chemledger.sources.tables import Inventory, load

# Hazard types of the hazard sheet columns, in column order (ids from 1).
HAZARD_TYPES = {"cmr": "CMR", "pbt": "PBT", "vpvb": "vPvB", "endocrine_disruptor": "Endocrine Disruptor",
                "sensitiser": "Sensitiser"}
# General regulations whose facts speak for an endpoint.
ENDPOINT_REGULATIONS = {"PBT": "pbt_vpvb", "vPvB": "pbt_vpvb", "Endocrine Disruptor": "endocrine_disruptors"}


def _sheet(inv: Inventory) -> DataFrame:
    return normalise_missing(inv.regulation_sheet)


def _tokens(inv: Inventory) -> DataFrame:
    return tokenize(X.regulation_cells(_sheet(inv)), inv.sheet_rule)


def _identifiers(inv: Inventory) -> DataFrame:
    return X.extract_identifiers(X.raw_lines(X.regulation_cells(inv.regulation_sheet)))


def tokenize_cells(spark: SparkSession, folder: str) -> DataFrame:
    return _tokens(Inventory(spark, folder)).select("row_ord", "column_name", "pos", "line", "token")


def tag_qualifiers(spark: SparkSession, folder: str) -> DataFrame:
    return _tokens(Inventory(spark, folder)).select("row_ord", "column_name", "pos", "token", "qualifier")


def carry_context(spark: SparkSession, folder: str) -> DataFrame:
    return X.carry_context(_tokens(Inventory(spark, folder)))


def build_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    return X.build_vocabularies(materialise(_tokens(inv)), _identifiers(inv))


def extract_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    return _identifiers(Inventory(spark, folder))


def resolve_identifier_overlap(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    return X.resolve_identifier_overlap(X.raw_lines(X.regulation_cells(inv.regulation_sheet)))


def harvest_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    return X.harvest_identifiers(_identifiers(Inventory(spark, folder)))


def extract_regulation_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of the sheet against the stored term and qualifier dimensions."""
    inv = Inventory(spark, folder)
    return X.extract_regulation_facts(X.carry_context(_tokens(inv)), inv.regulation_dimension, inv.sheet_column)


def unrecorded_sheet_facts(spark: SparkSession, folder: str) -> DataFrame:
    """What the sheet states about known and unknown identifiers but the inventory lacks."""
    inv = Inventory(spark, folder)
    facts = X.sheet_facts(X.carry_context(_tokens(inv)), inv.regulation_dimension, inv.sheet_column)
    return X.unrecorded_facts(facts, inv.chem_id, inv.regulations)


def suggest_term_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Misspelt terms of the sheet with the stored terms closest to them."""
    inv = Inventory(spark, folder)
    return X.suggest_repairs(_tokens(inv), dimension(inv.regulation_dimension, "regulation_names"))


def extract_regulation_sheet(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Vocabularies of the sheet added to the stored term and qualifier dimensions (new
    values after the stored ids), then the sheet's fact rows against them. The extended
    dimension table and the facts are published together as one snapshot; the facts are
    returned from it."""
    inv = Inventory(spark, folder)
    dims = inv.regulation_dimension
    tokens = materialise(_tokens(inv))
    vocab = materialise(X.build_vocabularies(tokens, _identifiers(inv)))
    terms = _extend(dimension(dims, "regulation_names"), vocab.filter(F.col("kind") == "term"), "value")
    quals = _extend(dimension(dims, "additional_information_regulation"),
                    vocab.filter(F.col("kind") == "qualifier"), "value")
    extended = (
        dims.filter(~F.col("dimension").isin("regulation_names", "additional_information_regulation"))
        .unionByName(terms.select(F.lit("regulation_names").alias("dimension"), "id", "name"))
        .unionByName(quals.select(F.lit("additional_information_regulation").alias("dimension"), "id", "name"))
    )
    extended = materialise(extended)
    facts = X.extract_regulation_facts(X.carry_context(tokens), extended, inv.sheet_column)
    facts = facts.drop("column_name", "term")
    snapshot = publish_inventory({"regulation_dimension": extended, "regulations": facts},
                                 out_root or warehouse_dir(spark))
    return load(spark, snapshot, "regulations")


def collapse_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    names = dimension(Inventory(spark, folder).regulation_dimension, "regulation_names")
    return X.collapse_case_variants(names, "name")


def _loose_key(c):
    """Lower case with every ASCII space removed."""
    return F.lower(F.replace(c, F.lit(" "), F.lit("")))


def match_terms_loosely(spark: SparkSession, folder: str) -> DataFrame:
    """Endpoint terms paired with stored names equal up to ASCII spaces and case."""
    inv = Inventory(spark, folder)
    vocab = inv.endpoint_terms.select("endpoint", "term").distinct().withColumn("_k", _loose_key(F.col("term")))
    names = dimension(inv.regulation_dimension, "regulation_names").select(
        F.col("id").alias("regulation_id"), "name").withColumn("_k", _loose_key(F.col("name")))
    return vocab.join(names, "_k", "inner").select("endpoint", "term", "regulation_id", "name")


# --- hazard sheet ----------------------------------------------------------------------


def _hazard_tokens(inv: Inventory) -> DataFrame:
    return X.tokenize_hazard_cells(X.hazard_cells(inv.hazard_sheet))


def _hazard_identifiers(inv: Inventory) -> DataFrame:
    return X.extract_identifiers_anchored(X.hazard_lines(X.hazard_cells(inv.hazard_sheet)))


def tokenize_hazard_cells(spark: SparkSession, folder: str) -> DataFrame:
    return _hazard_tokens(Inventory(spark, folder))


def extract_identifiers_anchored(spark: SparkSession, folder: str) -> DataFrame:
    return _hazard_identifiers(Inventory(spark, folder))


def build_hazard_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    inv = Inventory(spark, folder)
    return X.build_hazard_vocabularies(_hazard_tokens(inv), _hazard_identifiers(inv))


def _hazard_facts(inv: Inventory) -> DataFrame:
    tokens = _hazard_tokens(inv)
    vocab = X.build_hazard_vocabularies(tokens, _hazard_identifiers(inv))
    return X.extract_hazard_facts(X.hazard_context(tokens), vocab)


def extract_hazard_facts(spark: SparkSession, folder: str) -> DataFrame:
    return _hazard_facts(Inventory(spark, folder))


def _hazard_types(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, c, HAZARD_TYPES[c]) for i, c in enumerate(HAZARD_SHEET_COLUMNS)]
    return spark.createDataFrame(rows, "heh_type_id bigint, column_name string, type string")


def extract_hazard_sheet(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Hazard facts in the stored layout: identifiers plus type, classification and
    term ids, the classification and term dimensions numbered from 1 by value. The facts
    and the three hazard dimensions are published together as one snapshot; the facts
    are returned from it."""
    inv = Inventory(spark, folder)
    facts = materialise(_hazard_facts(inv))
    classif = number_rows(facts.select(F.col("classification").alias("c")).filter(F.col("c").isNotNull())
                          .distinct(), [F.col("c")], "heh_classif_id")
    names = number_rows(facts.select(F.col("term").alias("t")).distinct(), [F.col("t")], "heh_name_id")
    heh = (
        facts.join(F.broadcast(_hazard_types(spark)), "column_name", "left")
        .join(classif, F.col("classification") == F.col("c"), "left")
        .join(names, F.col("term") == F.col("t"), "left")
        .select("id", "subs_id", "casr_number", "ec_number", "index_number", "heh_type_id", "heh_classif_id",
                "heh_name_id")
    )
    snapshot = publish_inventory({
        "heh": heh,
        "heh_type": _hazard_types(spark).select(F.col("heh_type_id").alias("id"), "type"),
        "heh_classification": classif.select(F.col("heh_classif_id").alias("id"), F.col("c").alias("classification")),
        "heh_name": names.select(F.col("heh_name_id").alias("id"), F.col("t").alias("name")),
    }, out_root or warehouse_dir(spark))
    return spark.read.parquet(f"{snapshot}/heh.parquet").select(
        "id", "subs_id", "casr_number", "ec_number", "index_number", "heh_type_id", "heh_classif_id", "heh_name_id")


def hazards_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Hazard facts with the substance's names, the hazard type, classification and term."""
    inv = Inventory(spark, folder)
    subs = inv.substance.select(F.col("id").alias("_sid"), "class_name", "preferred_name")
    return (
        _hazard_facts(inv).join(F.broadcast(_hazard_types(spark)), "column_name", "left")
        .join(subs, F.col("subs_id") == F.col("_sid"), "left")
        .select("subs_id", "class_name", "preferred_name", "casr_number", "ec_number", "index_number", "type",
                "classification", F.col("term").alias("name"))
    )


def endpoint_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Each endpoint's terms ``(endpoint, term, origin)``: those that hazard facts, or the facts of
    its general regulation, tie to it more than chance would, plus the manual ones. A term found
    in several ways appears once, with the first of these origins.

    Terms are counted once per substance. Verdict words and dated notes are spread over the
    endpoints, so they drop out without a list of their own.
    """
    inv = Inventory(spark, folder)
    by_type = _hazard_facts(inv).join(F.broadcast(_hazard_types(spark)), "column_name").select(
        "subs_id", F.col("type").alias("endpoint"), "term").distinct()
    dims = inv.regulation_dimension
    names = broadcast_if_small(dimension(dims, "regulation_names").select(F.col("id").alias("regulation_id"), F.col("name").alias("term")))
    general = broadcast_if_small(dimension(dims, "general_regulation").select(F.col("id").alias("gen_reg_id"), F.col("name").alias("general")))
    facts = inv.regulations.select("subs_id", "regulation_id", "gen_reg_id").distinct().join(names, "regulation_id").join(general, "gen_reg_id")
    endpoints = spark.createDataFrame(list(ENDPOINT_REGULATIONS.items()), "endpoint string, general string")
    found = [
        associated_terms(by_type, "endpoint").select("endpoint", "term", F.lit("hazard_sheet").alias("origin")),
        associated_terms(facts, "general").join(F.broadcast(endpoints), "general").select(
            "endpoint", "term", F.lit("regulations").alias("origin")),
        inv.endpoint_terms.select("endpoint", "term", F.lit("manual").alias("origin")),
    ]
    order = F.array_position(F.array(*map(F.lit, ("hazard_sheet", "regulations", "manual"))), F.col("origin"))
    return reduce(DataFrame.unionByName, found).groupBy("endpoint", "term").agg(F.min_by("origin", order).alias("origin"))


# Expected-result SQL (DuckDB dialect) for the jobs whose result is fixed.
_REG_COLUMNS = [
    "eu_subreg_reach_subeval_annexiii", "eu_subreg_reach_subeval_general_eval", "eu_subreg_reach_svhc_cl_preliminary",
    "eu_subreg_reach_svhc_cl_definitive", "eu_subreg_reach_svhc_auth_prelim_inc_annexiv",
    "eu_subreg_reach_svhc_auth_annexiv", "eu_subreg_reach_svhc_auth_approved",
    "eu_subreg_reach_restrictedsub_annexvii_preliminary", "eu_subreg_clp_preliminary_cli_reg_dossier",
    "eu_subreg_clp_preliminary_harmonised_cl", "eu_subreg_clp_harmonized_cl_index_num",
    "eu_subreg_clp_harmonized_cl_hazard_class", "eu_subreg_clp_harmonized_cl_hazard",
    "eu_subreg_clp_harmonized_cl_spec_conc_limits", "eu_subreg_clp_harmonized_cl_notes",
    "eu_subreg_pop_prohib_annexi_part_a", "eu_subreg_wfd_env_quality", "eu_subreg_pbt_vpvb_assess_reach",
    "eu_subreg_endocrine_dis_eu_com", "eu_label_clp_harmonized_cl_pictogram", "eu_label_clp_harmonized_cl_hazard",
    "eu_label_clp_harmonized_cl_sup_hazard", "sw_subclass_chemprod_ord_restrict_subs_submix",
    "gr_subclass_com_ord_restrict_subs_articles", "gr_subclass_chemicals_act_restrict_submix",
]


def _unpivot_sql(table: str, columns: list[str]) -> str:
    parts = [f"SELECT row_ord, '{c}' AS column_name, {c} AS cell FROM {table} WHERE {c} IS NOT NULL"
             for c in columns]
    return " UNION ALL ".join(parts)


_REG_LINES_SQL = f"""
SELECT row_ord, column_name, CAST(u.i - 1 AS INTEGER) AS line, ls[u.i] AS text
FROM (SELECT row_ord, column_name, string_split(replace(cell, chr(13), ''), chr(10)) AS ls
      FROM ({_unpivot_sql('regulation_sheet', _REG_COLUMNS)})),
     LATERAL (SELECT unnest(range(1, len(ls) + 1)) AS i) u"""


def _matches_sql(lines: str, patterns: list[tuple[str, str]]) -> str:
    parts = []
    for kind, pat in patterns:
        parts.append(f"""
SELECT row_ord, column_name, line, '{kind}' AS kind, CAST(u.j - 1 AS INTEGER) AS match_no, m[u.j] AS value
FROM (SELECT row_ord, column_name, line, regexp_extract_all(text, '{pat}') AS m FROM ({lines})),
     LATERAL (SELECT unnest(range(1, len(m) + 1)) AS j) u""")
    return " UNION ALL ".join(parts)


EXTRACT_IDENTIFIERS_SQL = _matches_sql(_REG_LINES_SQL, [
    ("cas", r"[0-9]{1,7}-[0-9]{2}-[0-9]\.?"), ("ec", r"\.?[0-9]{1,3}-[0-9]{3}-[0-9]\.?"),
    ("index", r"[0-9]{1,3}-[0-9]{1,3}-[0-9]{2}-[0-9A-Z]")])

HARVEST_IDENTIFIERS_SQL = f"SELECT DISTINCT column_name, kind, value FROM ({EXTRACT_IDENTIFIERS_SQL})"

RESOLVE_IDENTIFIER_OVERLAP_SQL = f"""
WITH f AS (
  SELECT row_ord, column_name, line,
         regexp_extract_all(text, '[0-9]{{1,7}}-[0-9]{{2}}-[0-9]\\.?')[1] AS cas,
         regexp_extract_all(text, '\\.?[0-9]{{1,3}}-[0-9]{{3}}-[0-9]\\.?')[1] AS ec,
         regexp_extract_all(text, '[0-9]{{1,3}}-[0-9]{{1,3}}-[0-9]{{2}}-[0-9A-Z]')[1] AS idx
  FROM ({_REG_LINES_SQL}))
SELECT row_ord, column_name, line,
       CASE WHEN idx IS NOT NULL AND contains(idx, cas) THEN NULL ELSE cas END AS cas,
       CASE WHEN idx IS NOT NULL AND contains(idx, ec) THEN NULL ELSE ec END AS ec,
       idx AS index_number
FROM f WHERE cas IS NOT NULL OR ec IS NOT NULL OR idx IS NOT NULL"""

_HAZ_COLUMNS = ["cmr", "pbt", "vpvb", "endocrine_disruptor", "sensitiser"]

_HAZ_LINES_SQL = f"""
SELECT row_ord, column_name, CAST(u.i - 1 AS INTEGER) AS line,
       regexp_replace(ls[u.i], '^\\s+|\\s+$', '', 'g') AS text
FROM (SELECT row_ord, column_name,
             string_split(regexp_replace(cell, '^\\s+|\\s+$', '', 'g'), chr(10)) AS ls
      FROM ({_unpivot_sql('hazard_sheet', _HAZ_COLUMNS)})),
     LATERAL (SELECT unnest(range(1, len(ls) + 1)) AS i) u"""

EXTRACT_IDENTIFIERS_ANCHORED_SQL = _matches_sql(_HAZ_LINES_SQL, [
    ("cas", r"^[0-9]{1,6}-[0-9]{2}-[0-9]\.?"), ("ec", r"^[0-9]{1,3}-[0-9]{3}-[0-9]$"),
    ("index", r"[0-9]{1,3}-[0-9]{1,3}-[0-9]{2}-[0-9A-Z]")])

TOKENIZE_HAZARD_CELLS_SQL = f"""
WITH p AS (
  SELECT row_ord, column_name, regexp_split_to_array(cell, '[\\n:;]') AS ps
  FROM ({_unpivot_sql('hazard_sheet', _HAZ_COLUMNS)})),
c AS (
  SELECT row_ord, column_name,
         list_filter(list_transform(ps, lambda x: regexp_replace(regexp_replace(regexp_replace(
             regexp_replace(x, '^\\s+|\\s+$', '', 'g'), '^[- ]+', ''), '\\sas\\s?', ' ', 'g'),
             '^\\s+|\\s+$', '', 'g')), lambda x: x <> '') AS ts
  FROM p)
SELECT row_ord, column_name, CAST(u.i - 1 AS INTEGER) AS pos, ts[u.i] AS token
FROM c, LATERAL (SELECT unnest(range(1, len(ts) + 1)) AS i) u"""

BUILD_HAZARD_VOCABULARIES_SQL = f"""
WITH t AS ({TOKENIZE_HAZARD_CELLS_SQL}),
cl AS (SELECT DISTINCT column_name, 'classification' AS kind, token AS value FROM t
       WHERE contains(token, 'Self-classification') OR contains(token, 'Harmonised C&L')),
ids AS (SELECT DISTINCT column_name, kind, value FROM ({EXTRACT_IDENTIFIERS_ANCHORED_SQL})),
ex AS (SELECT column_name, value FROM cl UNION SELECT column_name, value FROM ids)
SELECT DISTINCT t.column_name, 'term' AS kind, t.token AS value FROM t
WHERE NOT EXISTS (SELECT 1 FROM ex WHERE ex.column_name = t.column_name AND ex.value = t.token)
UNION ALL SELECT * FROM ids
UNION ALL SELECT * FROM cl"""

COLLAPSE_CASE_VARIANTS_SQL = """
WITH n AS (SELECT DISTINCT name FROM regulation_dimension WHERE dimension = 'regulation_names'),
r AS (SELECT name, lower(name) AS low,
             length(name) - length(regexp_replace(name, '\\p{Lu}', '', 'g')) AS up FROM n)
SELECT arg_min(name, struct_pack(u := -up, t := name)) AS term, count(*) AS variants
FROM r GROUP BY low"""

MATCH_TERMS_LOOSELY_SQL = """
WITH v AS (SELECT DISTINCT endpoint, term FROM endpoint_terms),
n AS (SELECT DISTINCT id, name FROM regulation_dimension WHERE dimension = 'regulation_names')
SELECT v.endpoint, v.term, n.id AS regulation_id, n.name FROM v JOIN n
  ON lower(replace(v.term, ' ', '')) = lower(replace(n.name, ' ', ''))"""

EXTRACT_HAZARD_FACTS_SQL = f"""
WITH t AS ({TOKENIZE_HAZARD_CELLS_SQL}),
v AS (SELECT column_name, value FROM ({BUILD_HAZARD_VOCABULARIES_SQL}) WHERE kind = 'term'),
c AS (
  SELECT row_ord, column_name, pos, token,
    last_value(nullif(regexp_extract(token, '^[0-9]{{1,6}}-[0-9]{{2}}-[0-9]\\.?'), '') IGNORE NULLS)
      OVER w AS casr_number,
    last_value(CASE WHEN regexp_full_match(token, '[0-9]{{1,3}}-[0-9]{{3}}-[0-9]') THEN token END IGNORE NULLS)
      OVER w AS ec_number,
    last_value(nullif(regexp_extract(token, '[0-9]{{1,3}}-[0-9]{{1,3}}-[0-9]{{2}}-[0-9A-Z]'), '') IGNORE NULLS)
      OVER w AS index_number,
    last_value(CASE WHEN contains(token, 'Self-classification') OR contains(token, 'Harmonised C&L')
                    THEN token END IGNORE NULLS) OVER w AS classification
  FROM t
  WINDOW w AS (PARTITION BY row_ord, column_name ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT row_number() OVER (ORDER BY c.row_ord, c.column_name, c.pos) AS id, c.row_ord AS subs_id, c.column_name,
       c.token AS term, c.casr_number, c.ec_number, c.index_number, c.classification
FROM c JOIN v ON v.column_name = c.column_name AND v.value = c.token"""

HAZARDS_DECODED_SQL = f"""
WITH f AS ({EXTRACT_HAZARD_FACTS_SQL}),
ty AS (SELECT * FROM (VALUES ('cmr', 'CMR'), ('pbt', 'PBT'), ('vpvb', 'vPvB'),
                             ('endocrine_disruptor', 'Endocrine Disruptor'), ('sensitiser', 'Sensitiser'))
       AS x(column_name, type))
SELECT f.subs_id, s.class_name, s.preferred_name, f.casr_number, f.ec_number, f.index_number, ty.type,
       f.classification, f.term AS name
FROM f LEFT JOIN ty USING (column_name) LEFT JOIN substance s ON s.id = f.subs_id"""


_HAZARD_TYPES_SQL = """SELECT * FROM (VALUES (1, 'cmr', 'CMR'), (2, 'pbt', 'PBT'), (3, 'vpvb', 'vPvB'),
    (4, 'endocrine_disruptor', 'Endocrine Disruptor'), (5, 'sensitiser', 'Sensitiser'))
    AS x(heh_type_id, column_name, type)"""

_ASSOCIATED_SQL = """
SELECT grp, term FROM (
  SELECT grp, term, k, t, g, n, 2 * (k * ln(k * n / (t * g))
    + CASE WHEN t > k THEN (t - k) * ln((t - k) * n / (t * (n - g))) ELSE 0 END
    + CASE WHEN g > k THEN (g - k) * ln((g - k) * n / ((n - t) * g)) ELSE 0 END
    + CASE WHEN n - t - g + k > 0 THEN (n - t - g + k) * ln((n - t - g + k) * n / ((n - t) * (n - g))) ELSE 0 END) AS score
  FROM (SELECT grp, term, CAST(count(*) AS DOUBLE) AS k, CAST(sum(count(*)) OVER (PARTITION BY term) AS DOUBLE) AS t,
               CAST(sum(count(*)) OVER (PARTITION BY grp) AS DOUBLE) AS g, CAST(sum(count(*)) OVER () AS DOUBLE) AS n
        FROM ({}) GROUP BY grp, term))
WHERE k * n > t * g AND score >= 10.83"""

ENDPOINT_VOCABULARY_SQL = f"""
WITH h AS (SELECT DISTINCT f.subs_id, ty.type AS grp, f.term
           FROM ({EXTRACT_HAZARD_FACTS_SQL}) f JOIN ({_HAZARD_TYPES_SQL}) ty USING (column_name)),
r AS (SELECT DISTINCT r.subs_id, g.name AS grp, t.name AS term FROM regulations r
      JOIN (SELECT DISTINCT id, name FROM regulation_dimension WHERE dimension = 'general_regulation') g ON g.id = r.gen_reg_id
      JOIN (SELECT DISTINCT id, name FROM regulation_dimension WHERE dimension = 'regulation_names') t ON t.id = r.regulation_id),
found AS (
  SELECT grp AS endpoint, term, 1 AS o FROM ({_ASSOCIATED_SQL.format("SELECT grp, term FROM h")})
  UNION ALL
  SELECT e.endpoint, a.term, 2 FROM ({_ASSOCIATED_SQL.format("SELECT grp, term FROM r")}) a
  JOIN (VALUES ('PBT', 'pbt_vpvb'), ('vPvB', 'pbt_vpvb'), ('Endocrine Disruptor', 'endocrine_disruptors'))
       AS e(endpoint, general) ON e.general = a.grp
  UNION ALL SELECT endpoint, term, 3 FROM endpoint_terms)
SELECT endpoint, term, ['hazard_sheet', 'regulations', 'manual'][min(o)] AS origin FROM found GROUP BY endpoint, term"""

EXTRACT_HAZARD_SHEET_SQL = f"""
WITH f AS ({EXTRACT_HAZARD_FACTS_SQL}),
cl AS (SELECT c, row_number() OVER (ORDER BY c) AS heh_classif_id
       FROM (SELECT DISTINCT classification AS c FROM f WHERE classification IS NOT NULL)),
nm AS (SELECT t, row_number() OVER (ORDER BY t) AS heh_name_id FROM (SELECT DISTINCT term AS t FROM f))
SELECT f.id, f.subs_id, f.casr_number, f.ec_number, f.index_number, ty.heh_type_id, cl.heh_classif_id, nm.heh_name_id
FROM f LEFT JOIN ({_HAZARD_TYPES_SQL}) ty USING (column_name)
LEFT JOIN cl ON cl.c = f.classification LEFT JOIN nm ON nm.t = f.term"""
