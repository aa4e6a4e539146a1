"""Mix sources to target weights by Pareto order sampling.

Sources share the mix by weight, but no source is used more than ``max_copies`` times; what
a source cannot take is shared again among the others. A source whose target is r times its
size gets ``floor(r)`` certain copies of every document, and the rest is a sample of its
documents in Pareto order: each document draws random odds u / (1 - u), divided by its
inclusion odds, and the lowest ratios are taken until the target's words are reached.
Inclusion odds fall with the square root of a document's length, so the sampled part of a
source spreads over many documents instead of resting on a few very long ones.

The order is never sorted as a whole. Word counts per slice of the ranking find the slice
where a source reaches its target, and only that slice is sorted. The draw depends on id and
text alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemledger.operators.dimensions import broadcast_if_small
from chemledger.llm.staging import stage

WORD = r"[^\x20\x09-\x0D]+"
SLICES_PER_UNIT = 1024  # slices per unit of log odds; one holds at most 1/4096 of a source's documents


def _measured(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` plus a source key that orders nulls last, the size in words and the rank variable."""
    words = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    uniform = (F.pmod(draw, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)
    odds = F.log(uniform / (1 - uniform))
    return (docs.withColumn("_key", F.when(F.col("source").isNull(), F.lit("1"))
                            .otherwise(F.concat(F.lit("0"), F.col("source").cast("string"))))
            .withColumn("_size", words)
            .withColumn("_rank", odds + 0.5 * F.log(F.greatest(F.col("_size"), F.lit(1)).cast("double"))))


def source_targets(sizes: DataFrame, weights: list[float], max_copies: float = 3) -> DataFrame:
    """Add ``target`` to one row per source (``_key``, ``source_size``).

    Weights repeat over the sources in key order. A target is ``min(max_copies * size,
    weight * level)`` with one common level at which the targets add up to all sizes. In
    order of the level at which sources fill up, the level wanted is the largest of
    (what is left to share) / (weight still open).
    """
    every, by_key = Window.partitionBy(), Window.orderBy("_key")
    place = F.pmod(F.row_number().over(by_key) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))
    cap = F.col("source_size") * float(max_copies)
    fill = Window.orderBy(cap / F.col("_weight"), "_key")
    full_before = F.coalesce(F.sum(cap).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) - full_before) / open_weight
    return (weighted.withColumn("_level", level)
            .withColumn("target", F.least(cap, F.col("_weight") * F.max("_level").over(every)))
            .drop("_level", "_weight"))


def plan_mix(docs: DataFrame, weights: list[float], max_copies: float = 3, seed: int = 7) -> DataFrame:
    """One row per source: size, target, certain copies and where its Pareto order is cut."""
    rows = stage(_measured(docs.select("doc_id", "text", "source"), seed).select("_key", "_size", "_rank"))
    sizes = rows.groupBy("_key").agg(F.sum("_size").alias("source_size"))
    ratio = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    sources = stage(
        source_targets(sizes, weights, max_copies)
        .withColumn("_whole", F.floor(ratio + 1e-9).cast("int"))
        .withColumn("_rest", F.greatest(F.col("target") - F.col("_whole") * F.col("source_size"), F.lit(0.0))))
    sources = broadcast_if_small(sources)

    slice_of = F.floor(F.col("_rank") * SLICES_PER_UNIT)
    running = Window.partitionBy("_key").orderBy("_slice")
    slices = (rows.groupBy("_key", slice_of.alias("_slice")).agg(F.sum("_size").alias("_words"))
              .withColumn("_upto", F.sum("_words").over(running)).join(sources, "_key"))
    cut = (slices.filter((F.col("_rest") >= 1) & (F.col("_upto") > F.col("_rest")))
           .groupBy("_key").agg(F.min(F.struct("_slice", (F.col("_upto") - F.col("_words")).alias("_before"),
                                               "_rest")).alias("_cut"))
           .select("_key", "_cut.*"))
    cut = broadcast_if_small(stage(cut))
    # Rows of equal rank are the same row repeated: the default range frame counts them together.
    inside = (rows.withColumn("_slice", slice_of).join(cut, ["_key", "_slice"])
              .withColumn("_upto", F.col("_before") + F.sum("_size").over(
                  Window.partitionBy("_key").orderBy("_rank"))))
    fits = F.col("_upto") <= F.col("_rest")
    edge = inside.groupBy("_key").agg(
        F.coalesce(F.max(F.when(fits, F.col("_rank"))),
                   F.min(F.col("_slice")) / F.lit(float(SLICES_PER_UNIT)) - 1e-9).alias("_cut_rank"),
        (F.first("_rest") - F.coalesce(F.max(F.when(fits, F.col("_upto"))), F.first("_before"))).alias("_gap"))
    edge = broadcast_if_small(stage(edge))
    # One more document, the one that fits the remaining gap best, brings the words to the target.
    size_error = F.abs(F.col("_size") - F.col("_gap"))
    last = (rows.join(edge, "_key")
            .filter((F.col("_rank") > F.col("_cut_rank")) & (size_error < F.col("_gap")))
            .groupBy("_key").agg(F.min(F.struct(size_error.alias("e"), "_rank")).alias("_last"))
            .select("_key", F.col("_last._rank").alias("_last_rank")))
    return (sources.join(edge.drop("_gap"), "_key", "left").join(last, "_key", "left")
            .select("_key", "source_size", "target", "_whole", "_cut_rank", "_last_rank"))


def _copies() -> Column:
    sampled = (F.col("_rank") <= F.col("_cut_rank")) | (F.col("_rank") == F.col("_last_rank"))
    return F.col("_whole") + F.coalesce(sampled, F.lit(False)).cast("int")


def mix_sources(docs: DataFrame, weights: list[float], max_copies: float = 3, seed: int = 7) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, copies, taken``.

    Size is the number of words, 0 for a null or empty text. A null source is a source of
    its own, last in order. Rows that repeat both id and text are sampled together. If all
    texts are empty every target is 0. Other columns are ignored.
    """
    plan = broadcast_if_small(stage(plan_mix(docs, weights, max_copies, seed)))
    return (_measured(docs.select("doc_id", "text", "source"), seed).drop("text").join(plan, "_key")
            .select("doc_id", "source", F.col("_size").alias("size"), "source_size", "target",
                    _copies().alias("copies"), (F.col("_size") * _copies()).cast("long").alias("taken")))


def apply_mix(docs: DataFrame, weights: list[float], max_copies: float = 3, seed: int = 7) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, columns unchanged."""
    plan = broadcast_if_small(stage(plan_mix(docs, weights, max_copies, seed)))
    keep = [c for c in docs.columns]
    packed = docs.select("doc_id", "text", "source", F.struct(*keep).alias("_row"))
    return (_measured(packed, seed).join(plan, "_key").filter(_copies() > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), _copies()))).select("_row.*"))
