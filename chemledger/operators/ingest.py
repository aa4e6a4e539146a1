"""Incremental merge of a substance list into the inventory, as set-based Spark jobs.

Every merge is get-or-create: a known key keeps its stored id and a new key takes the
next id after the table's maximum, in list order. Nothing here walks rows one by one:

* entity resolution (``merge_identifiers``) needs no iteration. Only two kinds of row
  resolve by name: the first named row of each new valid identifier, and rows whose
  identifier is invalid or missing. All other rows inherit through their identifier.
* covering (``uncovered_facts``) is exact without pairing the facts of a group: a fact
  is covered when an earlier fact agrees with it on every level it sets, so each fact
  gives one key per subset of its set levels (at most 16) that its group needs, and the
  earliest fact of each key covers the others.

Ids are numbered with ``number_rows`` (range buckets plus a broadcast prefix), so no
numbering step runs in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemledger.operators.dimensions import (HIERARCHY_LEVELS, as_dimensions, broadcast_if_small,
                                             dimension, is_small, max_id, regulation_levels)
from chemledger.operators.lists import CAS_PATTERN, split_terms
from chemledger.operators.numbering import number_rows
from chemledger.operators.substrings import contained_names
from chemledger.session import materialise

# Fact-table columns of the four hierarchy levels, with the level tag of regulation_levels.
LEVEL_COLUMNS = [
    ("general", "gen_reg_id"),
    ("specific", "spec_reg_id"),
    ("subspecific", "subspec_reg_id"),
    ("special_cases", "special_cases_id"),
]
# Country recorded on merged facts (Europe); most list sources are EU regulations.
DEFAULT_COUNTRY_ID = 1
# Special case a registration source resolves to.
REGISTRATION_CASE = "registration_dossier"
# Candidate links that one task sorts.
LINKS_PER_TASK = 250_000


# ---------------------------------------------------------------------------------------
# Substances


def assign_ids(list_rows: DataFrame, substance: DataFrame, name_col: str = "preferred_name",
               order_col: str = "ord") -> DataFrame:
    """Get-or-create substance ids for the distinct non-null names of a list.

    A name equal to a stored preferred name takes the lowest such id (``is_new`` false);
    other names take ``max(id)+1`` onward ordered by their first list row.
    Returns ``(preferred_name, id, is_new)``.
    """
    names = (
        list_rows.filter(F.col(name_col).isNotNull())
        .groupBy(F.col(name_col).alias("preferred_name"))
        .agg(F.min(order_col).alias("_first"))
    )
    stored = (
        substance.filter(F.col("preferred_name").isNotNull())
        .groupBy("preferred_name").agg(F.min("id").alias("_known"))
    )
    # One row per name; both halves of the ids read it.
    joined = materialise(names.join(stored, "preferred_name", "left"))
    known = joined.filter(F.col("_known").isNotNull()).select(
        "preferred_name", F.col("_known").alias("id"), F.lit(False).alias("is_new"))
    new = number_rows(joined.filter(F.col("_known").isNull()), [F.col("_first"), F.col("preferred_name")], "id",
                      start=max_id(substance) + 1)
    return known.unionByName(new.select("preferred_name", "id", F.lit(True).alias("is_new")))


def merge_substances(list_rows: DataFrame, ids: DataFrame) -> DataFrame:
    """New substance rows for the new names of ``ids``; the class comes from the name's
    first list row, as stored there. Existing rows are never returned or changed."""
    first_class = (
        list_rows.filter(F.col("preferred_name").isNotNull())
        .groupBy("preferred_name")
        .agg(F.min_by("class_name", "ord").alias("class_name"))
    )
    return (
        ids.filter(F.col("is_new")).join(first_class, "preferred_name", "left")
        .select("id", "class_name", "preferred_name", F.lit(None).cast("string").alias("mol_formula"))
    )


def substance_rows(new: DataFrame) -> DataFrame:
    """New substances in the full stored schema (curated twins null)."""
    null = F.lit(None).cast("string")
    return new.select("id", "class_name", "preferred_name", "mol_formula",
                      null.alias("class_name_curated"), null.alias("preferred_name_curated"),
                      null.alias("mol_formula_curated"))


# ---------------------------------------------------------------------------------------
# Identifiers


def kind_id(dims, kind: str) -> Column:
    """The id of the lowest chem_type whose name contains ``kind`` (as a scalar column)."""
    rows = (
        dimension(as_dimensions(dims).df, "chem_type")
        .filter(F.col("name").contains(kind)).agg(F.min("id")).first()
    )
    return F.lit(rows[0] if rows else None).cast("long")


def merge_identifiers(exploded: DataFrame, substance: DataFrame,
                      chem_id: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Resolve exploded list identifiers to substances and identifier ids.

    A valid identifier (holding a CAS match) that equals a stored name takes that row's
    id (lowest if several) and substance; the list name is ignored. The first named row of
    a new valid identifier resolves its substance by name, and every row carrying it shares
    that substance and one new id, numbered from ``max(chem_id.id)+1`` by the identifier's
    first ``(ord, pos)``; without a named row both stay null. Invalid or missing identifiers
    resolve by name with a null identifier id. Only names looked up in these two ways get
    new substance ids, in order of the first row that needs them.

    Returns ``(rows, new_identifiers, names)``: rows are every input column plus
    ``(subs_id, chem_id)``; new identifiers are ``(id, name, subs_id)``; names are the
    looked-up names as ``assign_ids`` returns them.
    """
    rows = exploded.withColumn(
        "_valid", F.coalesce(F.col("identifier").rlike(CAS_PATTERN), F.lit(False)))
    stored = (
        chem_id.filter(F.col("name").isNotNull())
        .groupBy(F.col("name").alias("identifier"))
        .agg(F.min(F.struct("id", "subs_id")).alias("_s"))
        .select("identifier", F.col("_s.id").alias("_known_chem"), F.col("_s.subs_id").alias("_known_subs"))
    )
    per_ident = materialise(
        rows.filter(F.col("_valid"))
        .groupBy("identifier")
        .agg(F.min(F.struct("ord", "pos")).alias("_first"),
             F.min(F.when(F.col("preferred_name").isNotNull(),
                          F.struct("ord", "pos", "preferred_name"))).alias("_named"))
        .join(stored, "identifier", "left")
    )
    named = per_ident.filter(F.col("_known_chem").isNull() & F.col("_named").isNotNull())
    looked_up = named.select("_named.*").unionByName(
        rows.filter(~F.col("_valid")).select("ord", "pos", "preferred_name"))
    names = assign_ids(looked_up.withColumn("_at", F.struct("ord", "pos")), substance, order_col="_at")
    name_ids = names.select(F.col("preferred_name").alias("_nm"), F.col("id").alias("_name_subs"))
    new = number_rows(named, [F.col("_first.ord"), F.col("_first.pos"), F.col("identifier")], "_new_chem",
                      start=max_id(chem_id) + 1)
    new = new.join(name_ids, F.col("_named.preferred_name") == F.col("_nm"), "left")
    resolved = (
        per_ident.filter(F.col("_known_chem").isNotNull())
        .select("identifier", F.col("_known_chem").alias("_chem"), F.col("_known_subs").alias("_subs"))
        .unionByName(new.select("identifier", F.col("_new_chem").alias("_chem"),
                                F.col("_name_subs").alias("_subs")))
    )
    by_ident = rows.join(resolved.withColumnRenamed("identifier", "_rid"),
                         F.col("_valid") & (F.col("identifier") == F.col("_rid")), "left")
    by_name = by_ident.join(name_ids, ~F.col("_valid") & (F.col("preferred_name") == F.col("_nm")), "left")
    out = by_name.select(
        *exploded.columns,
        F.when(F.col("_valid"), F.col("_subs")).otherwise(F.col("_name_subs")).alias("subs_id"),
        F.when(F.col("_valid"), F.col("_chem")).alias("chem_id"),
    )
    new_identifiers = new.select(F.col("_new_chem").alias("id"), F.col("identifier").alias("name"),
                                 F.col("_name_subs").alias("subs_id"))
    return out, new_identifiers, names


def identifier_rows(new_identifiers: DataFrame, dims, kind: str = "cas") -> DataFrame:
    """New identifiers in the stored schema, with the kind id looked up by name."""
    return new_identifiers.select("id", "name", kind_id(dims, kind).alias("chem_type_id"), "subs_id")


# ---------------------------------------------------------------------------------------
# Structures


def merge_structures(resolved: DataFrame, structure: DataFrame, smiles_col: str = "smiles",
                     cas_kind_id: Column | None = None) -> DataFrame:
    """List-supplied structures for resolved substances, keyed on the text inventory-wide.

    A text equal to any stored structure adds nothing; otherwise each distinct text adds
    one row from its first ``(ord, pos)`` row, ids from ``max(id)+1`` in that order.
    """
    kind = cas_kind_id if cas_kind_id is not None else F.lit(1).cast("long")
    cand = resolved.filter(F.col(smiles_col).isNotNull() & F.col("subs_id").isNotNull()).select(
        "ord", "pos", "subs_id", "chem_id", F.col(smiles_col).alias("structure"))
    stored = structure.filter(F.col("structure").isNotNull()).select("structure").distinct()
    first = (
        cand.join(stored, "structure", "left_anti")
        .groupBy("structure")
        .agg(F.min(F.struct("ord", "pos", "subs_id", "chem_id")).alias("_f"))
    )
    numbered = number_rows(first, [F.col("_f.ord"), F.col("_f.pos")], "id", start=max_id(structure) + 1)
    return numbered.select("id", F.col("_f.subs_id").alias("subs_id"), kind.alias("chem_type_id"),
                           F.col("_f.chem_id").alias("chem_id"), "structure")


def backfill_structures(chem_id: DataFrame, structure: DataFrame, lookup: DataFrame,
                        cas_kind_id: Column | None = None) -> DataFrame:
    """Structures for identifiers that have none, from a prioritised lookup table.

    The best lookup row has the lowest priority, then the smallest text; identifiers
    without a usable row add nothing. Ids run from ``max(id)+1`` by identifier id.
    """
    kind = cas_kind_id if cas_kind_id is not None else F.lit(1).cast("long")
    linked = structure.filter(F.col("chem_id").isNotNull()).select(F.col("chem_id").alias("id")).distinct()
    cand = chem_id.select("id", "name", "subs_id").join(linked, "id", "left_anti")
    best = (
        lookup.filter(F.col("smiles").isNotNull())
        .groupBy("identifier").agg(F.min(F.struct("priority", "smiles")).alias("_b"))
    )
    found = cand.join(best, cand["name"] == best["identifier"], "inner").select(
        F.col("id").alias("_cid"), "subs_id", F.col("_b.smiles").alias("structure"))
    numbered = number_rows(found, [F.col("_cid")], "id", start=max_id(structure) + 1)
    return numbered.select("id", "subs_id", kind.alias("chem_type_id"), F.col("_cid").alias("chem_id"),
                           "structure")


def structure_rows(new: DataFrame) -> DataFrame:
    null = F.lit(None)
    return new.select("id", "subs_id", "chem_type_id", "chem_id", "structure",
                      null.cast("string").alias("structure_curated"),
                      null.cast("long").alias("substance_type_id"))


# ---------------------------------------------------------------------------------------
# Sources


# Hierarchy names from which testing each against every source costs more than looking them up.
MANY_NAMES = 1000


def match_sources(sources: DataFrame, levels: DataFrame, source_col: str = "source_name") -> DataFrame:
    """Every hierarchy name (as stored) that is a substring of the lower-cased source.

    Sources stream past a short ``(level, id, name)`` table. Names that merges add can make it
    long; from ``MANY_NAMES`` on they are looked up by their rarest run of characters instead.
    Returns ``(source_name, level, id, name)``.
    """
    src = sources.select(F.col(source_col).alias("source_name")).filter(
        F.col("source_name").isNotNull()).distinct()
    lv = levels.select("level", "id", "name")
    if lv.limit(MANY_NAMES).count() < MANY_NAMES:
        return src.join(F.broadcast(lv), F.lower(F.col("source_name")).contains(F.col("name")), "inner").select(
            "source_name", "level", "id", "name")
    low = src.withColumn("text", F.lower("source_name"))
    return low.join(contained_names(low, lv), "text").join(lv, "name").select("source_name", "level", "id", "name")


def _annex_key(low: Column) -> Column:
    """The words after the first space, joined by '_' (``reach annex vi`` -> ``annex_vi``)."""
    rest = F.try_element_at(F.split(low, " ", 2), F.lit(2))
    words = F.filter(F.split(F.trim(rest), r"\s+"), lambda w: w != "")
    return F.when(F.size(words) > 0, F.array_join(words, "_"))


def _numbered_names(names: DataFrame, start: int, level: str) -> DataFrame:
    return number_rows(names.distinct(), [F.col("name")], "id", start=start).select(
        F.lit(level).alias("level"), "id", "name")


def resolve_sources(sources: DataFrame, dims, source_col: str = "source_name") -> tuple[DataFrame, DataFrame]:
    """Resolve each distinct source to the four regulation levels.

    * No hierarchy name occurs in the lower-cased source: the lower-cased source becomes
      a new general regulation.
    * A hit and ``annex`` in the text: the words after the first, joined by ``_``, are
      found (exactly) or added as a specific regulation, which wins that level.
    * Otherwise a hit and ``registration`` in the text: the names occurring in
      ``registration_dossier`` join the hits.
    * A source equal to a general name resolves to it alone. Other levels take the
      longest hit, then the lowest id.

    All new names are added first; resolution runs against the extended dimensions.
    Returns ``(resolution, new_levels)``: resolution is ``(source_name, gen_reg_id,
    spec_reg_id, subspec_reg_id, special_cases_id)``; new levels are ``(level, id, name)``.
    """
    dims = as_dimensions(dims)
    levels = regulation_levels(dims.df)
    # Distinct sources and their first hits are read by every later step: compute once.
    src = materialise(
        sources.select(F.col(source_col).alias("source_name")).filter(F.col("source_name").isNotNull())
        .distinct().withColumn("low", F.lower("source_name"))
    )
    hits0 = materialise(match_sources(src, levels))
    no_hit = src.join(hits0.select("source_name").distinct(), "source_name", "left_anti")
    annex = (
        src.join(hits0.select("source_name").distinct(), "source_name", "left_semi")
        .filter(F.col("low").contains("annex"))
        .withColumn("key", _annex_key(F.col("low"))).filter(F.col("key").isNotNull())
    )
    specific = dimension(dims.df, "specific_regulation")
    general = dimension(dims.df, "general_regulation")
    new_general = _numbered_names(
        no_hit.select(F.col("low").alias("name")).join(general.select("name"), "name", "left_anti"),
        max_id(general) + 1, "general")
    new_specific = _numbered_names(
        annex.select(F.col("key").alias("name")).join(specific.select("name"), "name", "left_anti"),
        max_id(specific) + 1, "specific")
    new_levels = new_general.unionByName(new_specific)
    all_levels = broadcast_if_small(levels.unionByName(new_levels))

    hits = match_sources(src, all_levels).withColumn("_prio", F.lit(2))
    annex_hits = (
        annex.join(all_levels.filter(F.col("level") == "specific"), F.col("key") == F.col("name"))
        .select("source_name", "level", "id", "name", F.lit(0).alias("_prio"))
    )
    reg = src.join(hits0.select("source_name").distinct(), "source_name", "left_semi").filter(
        ~F.col("low").contains("annex") & F.col("low").contains("registration"))
    reg_hits = (
        reg.join(all_levels, F.lit(REGISTRATION_CASE).contains(F.col("name")))
        .select("source_name", "level", "id", "name", F.lit(1).alias("_prio"))
    )
    # Read twice below. Computed apart, it also keeps the joins of one task few: each holds memory of its own.
    cands = materialise(hits.unionByName(annex_hits).unionByName(reg_hits))
    exact_general = (
        cands.join(src, "source_name")
        .filter((F.col("level") == "general") & (F.col("name") == F.col("low")))
        .select("source_name", "id").groupBy("source_name").agg(F.min("id").alias("_eq"))
    )
    best = (
        cands.groupBy("source_name", "level")
        .agg(F.min(F.struct("_prio", (-F.length("name")).alias("_len"), "id")).alias("_b"))
        .groupBy("source_name")
        .agg(*[F.max(F.when(F.col("level") == lv, F.col("_b.id"))).alias(col) for lv, col in LEVEL_COLUMNS])
    )
    resolved = (
        src.select("source_name").join(best, "source_name", "left").join(exact_general, "source_name", "left")
        .select("source_name",
                F.coalesce("_eq", "gen_reg_id").alias("gen_reg_id"),
                *[F.when(F.col("_eq").isNull(), F.col(c)).alias(c) for _, c in LEVEL_COLUMNS[1:]])
    )
    return resolved, new_levels


# ---------------------------------------------------------------------------------------
# Terms


def merge_terms(rows: DataFrame, dims, cell: str = "original_annotation") -> tuple[DataFrame, DataFrame]:
    """Get-or-create term ids for every term of the rows' annotation lists.

    Terms are split as in ``split_multivalue``; null and empty terms are skipped. A term
    equal to a stored term name is known; each new term gets one id from ``max(id)+1``,
    ordered by the first ``ord`` where it occurs, then by the term.
    Returns ``(term_rows, new_terms)``: term rows are the input rows with ``term_pos``,
    ``term`` and ``regulation_id``; new terms are ``(id, name)``.
    """
    dims = as_dimensions(dims)
    names = dimension(dims.df, "regulation_names")
    terms = rows.filter(F.col(cell).isNotNull()).select(
        "*", F.posexplode(split_terms(F.col(cell))).alias("term_pos", "term")).filter(
        F.col("term").isNotNull() & (F.col("term") != ""))
    known = names.groupBy(F.col("name").alias("term")).agg(F.min("id").alias("_known"))
    # One row per term; both halves of the ids read it.
    first = materialise(terms.groupBy("term").agg(F.min("ord").alias("_first")).join(known, "term", "left"))
    new = number_rows(first.filter(F.col("_known").isNull()), [F.col("_first"), F.col("term")], "id",
                      start=max_id(names) + 1)
    ids = first.filter(F.col("_known").isNotNull()).select("term", F.col("_known").alias("regulation_id")) \
        .unionByName(new.select("term", F.col("id").alias("regulation_id")))
    # Few terms have most rows, so rows stay where they are if the ids can be sent to them.
    ids = F.broadcast(ids) if is_small(first) else ids
    return terms.join(ids, "term", "left"), new.select("id", F.col("term").alias("name"))


# ---------------------------------------------------------------------------------------
# Facts and covering


def _set_mask(level_cols: list[str]) -> Column:
    """Bit i is set when level i is not null."""
    return sum(F.when(F.col(c).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(level_cols))


def uncovered_facts(facts: DataFrame, order: Column, group_cols: list[str] | None = None,
                    level_cols: list[str] | None = None) -> DataFrame:
    """Facts covered by no earlier fact.

    Fact ``e`` covers ``r`` when ``e`` comes first in ``order``, both share the group
    columns, and on every level ``r`` sets, ``e`` has the same value. Each fact gives a row for
    each subset of its set levels that is the whole set of some fact in its group; ``r`` is
    covered when the earliest row with ``r``'s own levels and values is earlier than ``r``.
    Covering is transitive, so the result equals the sequential rule, and running it on its own
    output changes nothing. No pairs of facts are ever formed, so a hot group costs no more
    than its size. The facts are shuffled once, by group; all else happens where they then are.
    """
    group_cols = group_cols or ["subs_id", "regulation_id"]
    level_cols = level_cols or [c for _, c in LEVEL_COLUMNS]
    bit = lambda mask: F.call_function("shiftleft", F.lit(1).cast("long"), mask)
    has = lambda bits, some: F.col(bits).bitwiseAND(some) == some
    tagged = facts.withColumn("_ord", order).withColumn("_set", _set_mask(level_cols))
    tagged = tagged.withColumn("_sets", F.bit_or(bit(F.col("_set"))).over(Window.partitionBy(*group_cols)))
    # The masks come from a literal array and a bit test, which stays in generated code.
    masks = F.explode(F.array(*[F.lit(m) for m in range(1 << len(level_cols))]))
    keys = tagged.select("*", masks.alias("_m")).filter(has("_set", F.col("_m")) & has("_sets", bit(F.col("_m"))))
    # Levels outside the subset hold 0, so keys never compare nulls.
    values = [F.when(F.col("_m").bitwiseAND(F.lit(1 << i)) != 0, F.col(c)).otherwise(F.lit(0).cast("long"))
              for i, c in enumerate(level_cols)]
    # Only the row with a fact's own levels carries the fact; the others are sorted along with it.
    rest = [c for c in facts.columns if c not in group_cols]
    keys = keys.select(*group_cols, "_m", *[v.alias(f"_v{i}") for i, v in enumerate(values)], "_ord",
                       F.when(F.col("_m") == F.col("_set"), F.struct(*rest)).alias("_fact"))
    same = Window.partitionBy(*group_cols, "_m", *[f"_v{i}" for i in range(len(values))])
    grouped = reduce(Column.__and__, [F.col(c).isNotNull() for c in group_cols])
    return (
        keys.withColumn("_earliest", F.min("_ord").over(same))
        .filter(F.col("_fact").isNotNull()
                & (~grouped | F.col("_earliest").isNull() | ~(F.col("_earliest") < F.col("_ord"))))
        .select(*[c if c in group_cols else F.col("_fact")[c].alias(c) for c in facts.columns])
    )


def merge_links(candidates: DataFrame, stored: DataFrame, start_id: int,
                country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    """New fact rows for candidate ``(subs_id, regulation_id, levels)`` links.

    A candidate is dropped when a stored fact or an earlier candidate covers it (see
    ``uncovered_facts``). Candidates come after every stored fact, ordered by ``(ord,
    pos, term_pos, source_name, regulation_id)``; identical candidates collapse to their first
    occurrence first, which is exact because the first one covers the others. Only the
    stored facts of the (substance, term) pairs in the batch are read, past a semi-join,
    so the work follows the batch, not the inventory. Kept links get ids from
    ``start_id`` in candidate order; the country is set, type, qualifier and identifier
    are not. Large batches are spread over as many tasks as they need, so that a task's
    memory doesn't grow with the batch.
    """
    tasks = -(-candidates.count() // LINKS_PER_TASK)
    spread = lambda df, *by: df.repartition(tasks, *by) if tasks > 1 else df
    level_cols = [c for _, c in LEVEL_COLUMNS]
    key = ["subs_id", "regulation_id", *level_cols]
    source = candidates["source_name"] if "source_name" in candidates.columns else F.lit("")
    cand = (
        spread(candidates, "ord", "pos")  # most identical candidates come from one list row
        .filter(F.col("subs_id").isNotNull() & F.col("regulation_id").isNotNull())
        .select(*key, F.struct(F.lit(1).alias("s"), F.col("ord").cast("long").alias("a"),
                               F.col("pos").cast("long").alias("b"), F.col("term_pos").cast("long").alias("c"),
                               F.coalesce(source, F.lit("")).alias("d"),
                               F.col("regulation_id").cast("long").alias("e")).alias("_o"))
        .groupBy(*key).agg(F.min("_o").alias("_o"))
    )
    # Only stored facts of a (substance, term) pair the batch touches can cover anything.
    stored = stored.join(cand.select("subs_id", "regulation_id"), ["subs_id", "regulation_id"], "left_semi")
    both = stored.select(*key, F.struct(
        F.lit(0).alias("s"), F.col("id").alias("a"), F.lit(0).cast("long").alias("b"),
        F.lit(0).cast("long").alias("c"), F.lit("").alias("d"), F.lit(0).cast("long").alias("e")).alias("_o")
    ).unionByName(cand)
    kept = uncovered_facts(spread(both, "subs_id", "regulation_id"), F.col("_o")).filter(F.col("_o.s") == 1)
    numbered = number_rows(kept, [F.col("_o")], "id", start=start_id)
    null = F.lit(None)
    return numbered.select(
        "id", "subs_id", F.lit(country_id).cast("long").alias("reg_country_id"),
        null.cast("long").alias("reg_type_id"), *level_cols,
        null.cast("long").alias("additional_information_id"), null.cast("string").alias("chem_id_name"),
        null.cast("long").alias("chem_type_id"), "regulation_id")


# ---------------------------------------------------------------------------------------
# Checkpoints


def high_water_marks(tables: dict[str, DataFrame], dims: DataFrame) -> DataFrame:
    """``max(id)`` of every inventory table and of every dimension, 0 when empty.

    The fact table comes first. Each mark is one partial-and-final aggregation; the
    dimensions share one grouped aggregation.
    """
    spark = dims.sparkSession
    parts = []
    for name in sorted(tables, key=lambda t: (t != "regulations", t)):
        parts.append(tables[name].agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("max_id"))
                     .select(F.lit(name).alias("table_name"), "max_id"))
    parts.append(dims.groupBy(F.col("dimension").alias("table_name")).agg(
        F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("max_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if parts else spark.createDataFrame([], "table_name string, max_id bigint")


def rollback(table: DataFrame, mark: int | None) -> DataFrame:
    """Rows at or below the mark; no mark keeps everything, a mark of 0 keeps nothing."""
    if mark is None:
        return table
    return table.filter(F.col("id") <= F.lit(mark))


def rollback_dimensions(dims: DataFrame, marks: dict[str, int]) -> DataFrame:
    """Roll every dimension of the shared dimension table back to its own mark."""
    if not marks:
        return dims
    keep = None
    for name, mark in marks.items():
        test = F.col("id") <= F.lit(mark)
        keep = F.when(F.col("dimension") == name, test) if keep is None else keep.when(
            F.col("dimension") == name, test)
    return dims.filter(keep.otherwise(F.lit(True)))

__all__ = [
    "assign_ids", "merge_substances", "merge_identifiers", "merge_structures", "backfill_structures",
    "match_sources", "resolve_sources", "merge_terms", "uncovered_facts", "merge_links",
    "high_water_marks", "rollback", "rollback_dimensions", "HIERARCHY_LEVELS",
]
