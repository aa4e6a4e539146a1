"""Training-set preparation: activity labels, exact stratified splits and class rebalancing.

Sizes are exact and membership is reproducible: rows are ordered inside their class by the
hex md5 of ``'<seed>:<key>'`` (equal in any engine), and quotas are cut from that order.
Splitting and undersampling only look for the row where a quota ends (``selection``), so
nothing is sorted. Where a draw needs the rank of every row, ``number_rows`` numbers even a
class of a billion rows in many tasks.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemledger.operators.numbering import number_rows
from chemledger.operators.selection import is_among_first
from chemledger.operators.views import cas_structures
from chemledger.session import materialise

# Stored verdict columns that become one label each.
LABEL_ENDPOINTS = ["cmr", "pbt", "vpvb", "endocrine_disruptor"]
# Verdicts that count as active.
ACTIVE_VERDICTS = ["YES", "Pending"]
# A label has a handful of classes; more means the label column is wrong.
MAX_CLASSES = 1000


def activity_labels(substance: DataFrame, structure: DataFrame, chem_id: DataFrame,
                    endpoint_annotation: DataFrame, endpoints: list[str] = LABEL_ENDPOINTS) -> DataFrame:
    """One row per CAS-linked structure, stored verdict row and endpoint, with a 0/1
    ``activity`` (1 for YES or Pending). The name falls back to the class name."""
    subs = substance.select(F.col("id").alias("subs_id"), "class_name", "preferred_name", "mol_formula")
    verdicts = endpoint_annotation.select(F.col("subs_id").alias("_vsid"), *endpoints)
    base = (
        cas_structures(structure, chem_id)
        .join(subs, "subs_id", "inner")
        .join(verdicts, F.col("subs_id") == F.col("_vsid"), "left")
    )
    pairs = F.array(*[
        F.struct(F.lit(e).alias("endpoint"),
                 F.when(F.coalesce(F.col(e).isin(ACTIVE_VERDICTS), F.lit(False)), 1).otherwise(0)
                 .cast("int").alias("activity"))
        for e in endpoints])
    return base.select(
        "subs_id", "cas", F.coalesce("preferred_name", "class_name").alias("name"), "mol_formula",
        "structure", F.explode(pairs).alias("_p"),
    ).select("subs_id", "cas", "name", "mol_formula", "structure", "_p.endpoint", "_p.activity")


def labelled_set(labels: DataFrame, endpoint: str = "cmr", key: str = "subs_id") -> DataFrame:
    """One row per key for one endpoint; a key with several rows takes its highest label."""
    return labels.filter(F.col("endpoint") == endpoint).groupBy(key).agg(
        F.max("activity").cast("int").alias("activity"))


def seeded_key(key: Column, seed: int) -> Column:
    """Hex md5 of '<seed>:<key>' — a reproducible pseudo-random order."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))


def class_counts(df: DataFrame, label: str = "activity", by: list[str] | None = None) -> dict:
    """Rows per class (per ``by`` group): a small aggregate, checked to stay small."""
    by = by or []
    rows = df.groupBy(*by, label).count().limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"{label} has too many classes to rebalance")
    return {tuple(r[c] for c in by) + (r[label],): int(r["count"]) for r in rows}


def largest_remainder(size: int, counts: dict) -> dict:
    """Share ``size`` among classes in proportion to their counts: floors first, then one
    more for the largest remainders, ties to the lower class."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: (size * k) // n for c, k in counts.items()}
    rest = size - sum(base.values())
    order = sorted(counts, key=lambda c: (-((size * counts[c]) % n), c))
    for c in order[:rest]:
        base[c] += 1
    return base


def ranked(df: DataFrame, seed: int, key: str = "subs_id", label: str = "activity",
           by: list[str] | None = None, rank_col: str = "_rank") -> DataFrame:
    """Rank rows from 0 inside their class (and ``by`` groups) by the seeded hash."""
    by = list(by or []) + [label]
    keyed = df.withColumn("_h", seeded_key(F.col(key), seed))
    return number_rows(keyed, [F.col("_h"), F.col(key)], rank_col, start=0, by=by).drop("_h")


def seeded_order(key: str, seed: int) -> list[Column]:
    """The order of ``ranked`` for ``selection``: the hash's first 60 bits, the hash, the key."""
    h = seeded_key(F.col(key), seed)
    return [F.conv(F.substring(h, 1, 15), 16, 10).cast("long"), h, F.col(key)]


def stratified_split(df: DataFrame, train_prop: float = 0.8, test_prop: float = 0.2, seed: int = 42,
                     key: str = "subs_id", label: str = "activity") -> DataFrame:
    """Disjoint train and test sets that keep class shares.

    Train takes ``floor(train_prop * n)`` rows and test ``ceil(test_prop * n)``, each shared
    among classes by largest remainder; inside a class the lowest seeded ranks go to train,
    the next to test, and the rest are left out. Adds a ``split`` column.
    """
    df = materialise(df)  # read by every count and by the result
    counts = {k[0]: v for k, v in class_counts(df, label).items()}
    n = sum(counts.values())
    train = largest_remainder(math.floor(train_prop * n), counts)
    test = largest_remainder(math.ceil(test_prop * n), counts)
    first = lambda quotas: is_among_first(df, seeded_order(key, seed), {(c,): q for c, q in quotas.items()}, [label])
    split = F.when(first(train), "train").when(first({c: train[c] + test[c] for c in train}), "test")
    return df.withColumn("split", split).filter(F.col("split").isNotNull())


def undersample(df: DataFrame, seed: int = 0, key: str = "subs_id", label: str = "activity",
                by: list[str] | None = None) -> DataFrame:
    """Cut every class (within each ``by`` group) to the size of its smallest class; the
    smallest class stays whole and other rows are kept by seeded rank."""
    by, df = list(by or []), materialise(df)
    counts = class_counts(df, label, by)
    smallest: dict = {}
    for k, v in counts.items():
        g = k[:-1]
        smallest[g] = min(v, smallest.get(g, v))
    quotas = {k: smallest[k[:-1]] for k in counts}
    return df.filter(is_among_first(df, seeded_order(key, seed), quotas, [*by, label]))


def seeded_draw(seed: int, parts: list, n: int) -> Column:
    """A draw in ``[0, n)`` from the first 60 bits of the hex md5 of
    ``'<seed>:<part>:...'``; the same formula gives the same draw in any engine."""
    text = F.concat_ws(":", F.lit(str(seed)), *[p if isinstance(p, Column) else F.lit(str(p)) for p in parts])
    bits = F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")
    return F.pmod(bits, F.lit(n))


def oversample(df: DataFrame, seed: int = 0, key: str = "subs_id", label: str = "activity",
               by: list[str] | None = None) -> DataFrame:
    """Keep every row once and add copies drawn with replacement from the same class until
    each class (within each ``by`` group) has as many rows as its largest class.

    Draw ``j`` of a class picks the row of seeded rank ``md5('<seed>:<group>:<class>:<j>')
    mod n_c``; draws come from ``spark.range`` and meet the ranked rows in one equi-join.
    """
    by = list(by or [])
    spark = df.sparkSession
    counts = class_counts(df, label, by)
    largest: dict = {}
    for k, v in counts.items():
        largest[k[:-1]] = max(v, largest.get(k[:-1], v))
    draws = None
    for k, n_c in counts.items():
        extra = largest[k[:-1]] - n_c
        if extra <= 0:
            continue
        lits = [F.lit(v).alias(c) for c, v in zip(by + [label], k)]
        d = spark.range(extra).select(
            *lits, seeded_draw(seed, [*k, F.col("id").cast("string")], n_c).alias("_rank"))
        draws = d if draws is None else draws.unionByName(d)
    if draws is None:
        return df
    r = ranked(df, seed, key, label, by)
    copies = draws.join(r, by + [label, "_rank"], "inner").drop("_rank")
    return df.unionByName(copies.select(*df.columns))


def replicate_class(df: DataFrame, cls: int = 1, times: int = 2, label: str = "activity") -> DataFrame:
    """Every row of class ``cls`` appears ``times`` times in total; other rows once."""
    if times not in (2, 3):
        raise ValueError("times must be 2 or 3")
    reps = F.when(F.col(label) == F.lit(cls), F.lit(times)).otherwise(F.lit(1))
    return df.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), reps))).drop("_rep")


def reattach(keys: DataFrame, rows: DataFrame, key: str = "subs_id") -> DataFrame:
    """Full rows for every occurrence of a resampled key; unknown keys drop out."""
    return keys.select(key).join(rows, key, "inner")


CORRECTIONS = ("none", "subsampling", "oversampling", "double", "triple", "smoteenn")


def prepare_training_sets(df: DataFrame, train_prop: float = 0.8, test_prop: float = 0.2,
                          correction: str = "subsampling", split_seed: int = 42,
                          sample_seed: int = 0, key: str = "subs_id",
                          label: str = "activity", features: str = "features",
                          rebalance_test: bool = True) -> DataFrame:
    """Stratified split, then the named correction inside train and inside test
    separately; rows never move between splits. Returns one frame with ``split``.

    With ``rebalance_test`` off, the test set keeps its class shares. ``smoteenn`` needs an
    array of numbers per row in ``features``; its synthetic rows have a null key."""
    correction = (correction or "none").lower()
    split = stratified_split(df, train_prop, test_prop, split_seed, key, label)
    if correction == "none":
        return split
    if not rebalance_test:
        test = split.filter(F.col("split") == "test")
        return _corrected(split.filter(F.col("split") == "train"), correction, sample_seed, key, label,
                          features).unionByName(test, allowMissingColumns=True)
    return _corrected(split, correction, sample_seed, key, label, features)


def _corrected(split: DataFrame, correction: str, seed: int, key: str, label: str, features: str) -> DataFrame:
    """Each split's rows after the named correction."""
    if correction == "subsampling":
        return undersample(split, seed, key, label, by=["split"])
    if correction == "oversampling":
        return oversample(split, seed, key, label, by=["split"])
    if correction in ("double", "triple"):
        return replicate_class(split, 1, 2 if correction == "double" else 3, label)
    if correction == "smoteenn":
        from chemledger.operators.neighbours import smote_enn
        parts = [smote_enn(split.filter(F.col("split") == name), seed=seed, label=label, features=features, key=key)
                 .withColumn("split", F.lit(name)) for name in ("train", "test")]
        return parts[0].unionByName(parts[1])
    raise ValueError(f"unknown correction {correction!r}; use one of {CORRECTIONS}")


def multi_label_split(df: DataFrame, labels: list[str], train_prop: float = 0.8, seed: int = 42,
                      key: str = "structure") -> DataFrame:
    """One split for the models of all labels: ``split`` is train or test.

    ``key`` is unique. Train holds ``floor(train_prop * n)`` rows. Of the rows with the same
    values in all labels it holds that share rounded up or down, so each label keeps its class
    shares to within one row per combination. Inside a combination, a seeded hash of the key
    decides; the order of the input doesn't matter.
    """
    df = materialise(df)
    counts = {tuple(r[c] for c in labels): r["n"] for r in df.groupBy(*labels).agg(F.count(F.lit(1)).alias("n")).collect()}
    share = Fraction(str(train_prop))
    quotas = {k: math.floor(share * n) for k, n in counts.items()}
    left = math.floor(share * sum(counts.values())) - sum(quotas.values())
    by_rest = sorted(counts, key=lambda k: (quotas[k] - share * counts[k], str(k)))
    for k in by_rest[:left]:
        quotas[k] += 1
    return df.withColumn("split", F.when(is_among_first(df, seeded_order(key, seed), quotas, labels), "train").otherwise("test"))
