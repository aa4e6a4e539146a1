"""Endpoint classification: evidence, the verdict rule, the matrix, totals and the upsert.

The whole classification is one scan of the fact table. Facts first meet the broadcast
``regulation_id -> endpoint`` vocabulary (an inner join, so non-evidence facts drop out
at once), then the broadcast level dimensions, and finally one partial-and-final
aggregation per substance. Each substance's evidence is reduced map-side, so a substance
with very many facts, or a term that holds a tenth of all facts, never lands whole in
one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemledger.operators.dimensions import as_dimensions, broadcast_if_small, decode, dimension
from chemledger.operators.numbering import number_rows
from chemledger.schemas import LEVEL_OF_DIMENSION

# Verdict names by rank: the highest rank of a substance's evidence wins.
VERDICTS = ["No information", "Pending", "YES", "NO"]
VERDICT_BY_RANK = {0: "No information", 1: "Pending", 2: "YES", 3: "NO"}

# Special cases and qualifiers that make a fact provisional (drafts and pending dossiers).
PROVISIONAL_SPECIAL_CASES = ["registration_dossier", "notification"]
PROVISIONAL_QUALIFIERS = [
    "Submitted SVHC intentions",
    "Withdrawn SVHC intentions and submissions",
    "Amendment 2016/1179",
]
# Regulation levels whose facts confirm a hazard.
CONFIRMING_GENERAL = ["clp", "pbt_vpvb", "endocrine_disruptors"]
CONFIRMING_SPECIFIC = ["svhc", "harmonised_C&L", "annex_vi"]
CONFIRMING_SUBSPECIFIC = ["candidate_list", "hazard_class"]
# Terms that rule a hazard out.
NEGATIVE_TERMS = ["Not PBT", "Not vPvB"]

# Endpoints of the stored verdict table and of the verdict matrix, with their columns.
STORED_ENDPOINTS = [("CMR", "cmr"), ("PBT", "pbt"), ("vPvB", "vpvb"),
                    ("Endocrine Disruptor", "endocrine_disruptor")]
MATRIX_ENDPOINTS = STORED_ENDPOINTS + [("Sensitiser", "sensitiser")]

# Sources that decide a registry verdict.
REGISTRY_YES_SOURCES = ["SVHC", "REACH Annex VI", "EPA Genetox"]
REGISTRY_PENDING_SOURCES = ["CLP Notification", "REACH Registration", "REACH Annex III"]

MAX_ENDPOINTS = 1000


def _is_in(col: Column, values: list[str]) -> Column:
    """SQL ``IN`` that is false, not null, for a null input."""
    return F.coalesce(col.isin(values), F.lit(False))


def endpoint_names(endpoint_terms: DataFrame) -> list[str]:
    """The distinct endpoint names, sorted. Endpoints are a handful of hazard families;
    more than MAX_ENDPOINTS means the vocabulary is malformed."""
    rows = endpoint_terms.select("endpoint").distinct().limit(MAX_ENDPOINTS + 1).collect()
    if len(rows) > MAX_ENDPOINTS:
        raise ValueError("endpoint vocabulary has too many endpoints")
    return sorted(r[0] for r in rows)


def term_endpoints(dims: DataFrame, endpoint_terms: DataFrame) -> DataFrame:
    """``(regulation_id, term, endpoint)`` for stored terms equal to an endpoint term.

    Equality is exact. A term serving two endpoints gives two rows; repeated vocabulary
    pairs collapse.
    """
    names = dimension(as_dimensions(dims).df, "regulation_names").select(
        F.col("id").alias("regulation_id"), F.col("name").alias("term"))
    vocab = endpoint_terms.select("endpoint", "term").distinct()
    return names.join(vocab, "term", "inner").select("regulation_id", "term", "endpoint")


def decoded_evidence(regulations: DataFrame, dims: DataFrame, endpoint_terms: DataFrame) -> DataFrame:
    """Every fact that is evidence for an endpoint, with its level names (repeats kept)."""
    dims = as_dimensions(dims)
    facts = regulations.select(
        "subs_id", "regulation_id", "gen_reg_id", "spec_reg_id", "subspec_reg_id",
        "special_cases_id", "additional_information_id")
    ev = facts.join(broadcast_if_small(term_endpoints(dims, endpoint_terms)), "regulation_id", "inner")
    ev = decode(ev, dims, "gen_reg_id", "general_regulation", "general")
    ev = decode(ev, dims, "spec_reg_id", "specific_regulation", "specific")
    ev = decode(ev, dims, "subspec_reg_id", "subspecific_regulation", "subspecific")
    ev = decode(ev, dims, "special_cases_id", "special_cases_regulation", "special_case")
    ev = decode(ev, dims, "additional_information_id", "additional_information_regulation",
                "qualifier")
    return ev.select("subs_id", "endpoint", "term", "general", "specific", "subspecific",
                     "special_case", "qualifier")


def endpoint_evidence(regulations: DataFrame, dims: DataFrame, endpoint_terms: DataFrame) -> DataFrame:
    """Distinct decoded evidence rows per endpoint."""
    return decoded_evidence(regulations, dims, endpoint_terms).distinct()


def evidence_rank(ev: DataFrame) -> Column:
    """The verdict rule as a rank: 3 NO, 2 YES, 1 Pending, 0 No information."""
    provisional = (_is_in(F.col("special_case"), PROVISIONAL_SPECIAL_CASES)
                   | _is_in(F.col("qualifier"), PROVISIONAL_QUALIFIERS))
    confirming = (_is_in(F.col("general"), CONFIRMING_GENERAL)
                  | _is_in(F.col("specific"), CONFIRMING_SPECIFIC)
                  | _is_in(F.col("subspecific"), CONFIRMING_SUBSPECIFIC))
    return (
        F.when(_is_in(F.col("term"), NEGATIVE_TERMS), 3)
        .when(~provisional & confirming, 2)
        .when(provisional, 1)
        .otherwise(0)
    )


def rank_to_verdict(rank: Column) -> Column:
    expr = F.when(rank == 3, "NO").when(rank == 2, "YES").when(rank == 1, "Pending")
    return expr.otherwise("No information")


def endpoint_verdicts(regulations: DataFrame, dims: DataFrame, endpoint_terms: DataFrame) -> DataFrame:
    """One verdict per (subs_id, endpoint) that has evidence, for any subs_id."""
    ev = decoded_evidence(regulations, dims, endpoint_terms)
    return (
        ev.withColumn("rank", evidence_rank(ev))
        .groupBy("subs_id", "endpoint")
        .agg(F.max("rank").alias("rank"))
        .select("subs_id", "endpoint", rank_to_verdict(F.col("rank")).alias("verdict"))
    )


def _slot(i: int) -> str:
    return f"_rank_{i}"


def ranks_per_substance(regulations: DataFrame, dims: DataFrame, endpoint_terms: DataFrame,
                        endpoints: list[str]) -> DataFrame:
    """One row per subs_id with evidence: the highest rank for each endpoint (null: none).

    A single ``groupBy(subs_id)`` with one conditional max per endpoint, so the facts are
    shuffled once, already reduced map-side.
    """
    ev = decoded_evidence(regulations, dims, endpoint_terms)
    ev = ev.select("subs_id", "endpoint", evidence_rank(ev).alias("rank"))
    return ev.groupBy("subs_id").agg(*[
        F.max(F.when(F.col("endpoint") == e, F.col("rank"))).alias(_slot(i))
        for i, e in enumerate(endpoints)])


def _substance_ranks(substance: DataFrame, regulations: DataFrame, dims: DataFrame,
                     endpoint_terms: DataFrame, endpoints: list[str]) -> DataFrame:
    ranks = ranks_per_substance(regulations, dims, endpoint_terms, endpoints)
    subs = substance.select(F.col("id").alias("subs_id"))
    return subs.join(ranks, "subs_id", "left")


def classify_endpoints(substance: DataFrame, regulations: DataFrame, dims: DataFrame,
                       endpoint_terms: DataFrame, endpoints: list[str] | None = None) -> DataFrame:
    """Every substance gets one verdict per endpoint; no evidence means No information."""
    endpoints = endpoints if endpoints is not None else endpoint_names(endpoint_terms)
    if not endpoints:
        return substance.sparkSession.createDataFrame(
            [], "subs_id bigint, endpoint string, verdict string")
    joined = _substance_ranks(substance, regulations, dims, endpoint_terms, endpoints)
    pairs = F.array(*[F.struct(F.lit(e).alias("endpoint"), F.col(_slot(i)).alias("rank"))
                      for i, e in enumerate(endpoints)])
    return (
        joined.select("subs_id", F.explode(pairs).alias("p"))
        .select("subs_id", F.col("p.endpoint").alias("endpoint"),
                rank_to_verdict(F.coalesce(F.col("p.rank"), F.lit(0))).alias("verdict"))
    )


def verdict_matrix(substance: DataFrame, regulations: DataFrame, dims: DataFrame,
                   endpoint_terms: DataFrame,
                   columns: list[tuple[str, str]] = MATRIX_ENDPOINTS) -> DataFrame:
    """One row per substance, one verdict column per endpoint, never null."""
    endpoints = [e for e, _ in columns]
    joined = _substance_ranks(substance, regulations, dims, endpoint_terms, endpoints)
    return joined.select("subs_id", *[
        rank_to_verdict(F.coalesce(F.col(_slot(i)), F.lit(0))).alias(col)
        for i, (_, col) in enumerate(columns)])


def verdict_totals(substance: DataFrame, regulations: DataFrame, dims: DataFrame,
                   endpoint_terms: DataFrame) -> DataFrame:
    """Substances per endpoint and verdict, zeros included.

    One global aggregation with a conditional count per (endpoint, verdict), so every
    pair exists even when no substance has it; the counts of an endpoint sum to the
    substance count.
    """
    endpoints = endpoint_names(endpoint_terms)
    if not endpoints:
        return substance.sparkSession.createDataFrame(
            [], "endpoint string, verdict string, substances bigint")
    joined = _substance_ranks(substance, regulations, dims, endpoint_terms, endpoints)
    aggs, cells = [], []
    for i, e in enumerate(endpoints):
        rank = F.coalesce(F.col(_slot(i)), F.lit(0))
        for r, v in VERDICT_BY_RANK.items():
            name = f"_c_{i}_{r}"
            aggs.append(F.count_if(rank == r).alias(name))
            cells.append(F.struct(F.lit(e).alias("endpoint"), F.lit(v).alias("verdict"),
                                  F.col(name).alias("substances")))
    return (
        joined.agg(*aggs)
        .select(F.explode(F.array(*cells)).alias("c"))
        .select("c.endpoint", "c.verdict", F.col("c.substances").cast("long").alias("substances"))
    )


def merge_verdicts(stored: DataFrame, batch: DataFrame, start_id: int,
                   columns: list[str] | None = None) -> DataFrame:
    """Upsert a verdict batch ``(subs_id, <columns>)`` into the stored verdict table.

    Per column a stored ``YES`` never changes; anything else takes the batch verdict.
    Stored rows whose substance is not in the batch are unchanged. Batch substances with
    no stored row get new ids from ``start_id`` in ascending subs_id order. Running the
    merge on its own output changes nothing.
    """
    columns = columns or [c for _, c in STORED_ENDPOINTS]
    b = batch.select("subs_id", *[F.col(c).alias(f"_new_{c}") for c in columns])
    updated = stored.join(b, "subs_id", "left").select(
        "id", "subs_id", *[
            F.when(F.col(c) == "YES", F.col(c))
            .when(F.col(f"_new_{c}").isNotNull(), F.col(f"_new_{c}"))
            .otherwise(F.col(c)).alias(c)
            for c in columns])
    fresh = b.join(stored.select("subs_id"), "subs_id", "left_anti")
    fresh = number_rows(fresh, [F.col("subs_id")], id_col="id", start=start_id).select(
        "id", "subs_id", *[F.col(f"_new_{c}").alias(c) for c in columns])
    return updated.unionByName(fresh)


def registry_verdicts(registry: DataFrame, endpoint_terms: DataFrame) -> DataFrame:
    """Endpoint verdicts of registry synonyms from their sources alone.

    Evidence is a CAS-type synonym row whose original annotation equals an endpoint
    term. Every synonym with evidence for any endpoint gets one row per endpoint: YES if
    any evidence source confirms the hazard, else Pending if any source is a pending one,
    else No information. One ``groupBy(synonym)`` with a conditional max per endpoint, so
    the evidence is shuffled once, reduced map-side.
    """
    endpoints = endpoint_names(endpoint_terms)
    rows = registry.filter(F.col("synonym_type").contains("CAS")).select(
        "synonym", "source_name", F.col("original_annotation").alias("term"))
    vocab = broadcast_if_small(endpoint_terms.select("endpoint", "term").distinct())
    ev = rows.join(vocab, "term", "inner")
    rank = (F.when(_is_in(F.col("source_name"), REGISTRY_YES_SOURCES), 2)
            .when(_is_in(F.col("source_name"), REGISTRY_PENDING_SOURCES), 1).otherwise(0))
    ev = ev.select("synonym", "endpoint", rank.alias("rank"))
    per_synonym = ev.groupBy("synonym").agg(*[
        F.max(F.when(F.col("endpoint") == e, F.col("rank"))).alias(_slot(i))
        for i, e in enumerate(endpoints)])
    pairs = F.array(*[F.struct(F.lit(e).alias("endpoint"), F.col(_slot(i)).alias("rank"))
                      for i, e in enumerate(endpoints)])
    return (
        per_synonym.select("synonym", F.explode(pairs).alias("p"))
        .select("synonym", F.col("p.endpoint").alias("endpoint"),
                rank_to_verdict(F.coalesce(F.col("p.rank"), F.lit(0))).alias("verdict"))
    )


def touched_substances(new_substance: DataFrame, new_regulations: DataFrame, new_dims: DataFrame,
                       regulations: DataFrame) -> DataFrame:
    """Distinct ``subs_id`` whose verdicts added rows can change: the added substances, those
    with added facts, and those with a stored fact whose term, level or qualifier id gets its
    first name."""
    ids = [new_substance.select(F.col("id").alias("subs_id")), new_regulations.select("subs_id")]
    for name in [r[0] for r in new_dims.select("dimension").distinct().collect()]:
        named = dimension(new_dims, name).select(F.col("id").alias(LEVEL_OF_DIMENSION[name]))
        ids.append(regulations.join(broadcast_if_small(named), LEVEL_OF_DIMENSION[name], "left_semi").select("subs_id"))
    return reduce(DataFrame.unionByName, ids).filter(F.col("subs_id").isNotNull()).distinct()


def update_totals(totals: DataFrame, changes: DataFrame, added_substances: int) -> DataFrame:
    """``verdict_totals`` after a merge, from those before it: each changed verdict moves one
    substance, and added substances start without information."""
    start = F.when(F.col("verdict") == VERDICT_BY_RANK[0], added_substances).otherwise(0)
    moved = changes.select("endpoint", F.explode(F.array(
        F.struct(F.col("old_verdict").alias("verdict"), F.lit(-1).alias("by")),
        F.struct(F.col("new_verdict").alias("verdict"), F.lit(1).alias("by")))).alias("m"))
    moved = moved.groupBy("endpoint", "m.verdict").agg(F.sum("m.by").alias("by"))
    return totals.join(F.broadcast(moved), ["endpoint", "verdict"], "left").select(
        "endpoint", "verdict", (F.col("substances") + start + F.coalesce("by", F.lit(0))).cast("long").alias("substances"))
