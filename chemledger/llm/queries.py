"""The operators applied to the tables of a folder, with production settings.

Every function takes ``(spark, folder)``, where the folder holds ``documents.parquet`` and
``embeddings.parquet``, reads the whole table and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chemledger.llm import (alignment, exact_dedup, licences, mixing, near_duplicates, nearest, packing, phrase_index,
                            repeated_passages, secrets, staging, token_store, toxicity)
from chemledger.llm.tokens import tokenizer_path

TOXIC_FROM = 0.3  # scores from here on count as toxic
SOURCE_WEIGHTS = [5, 2, 1]  # repeat over the sources in name order


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def mix_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a mix of the sources to target weights."""
    return mixing.mix_sources(documents(spark, folder), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        "vec_id", nearest.quantised(F.col("embedding")).alias("vector"))
    return nearest.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts; the row with the largest id stays."""
    return exact_dedup.exact_duplicates(documents(spark, folder), keep="largest")


def held_out() -> Column:
    """The quarter of all documents whose labels no model may see."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.FactorizationMachine:
    """The model fitted to the folder's labels, without the held-out quarter."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.train(documents(spark, folder), labels, usable=~held_out())


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    scored = documents(spark, folder).select(
        "doc_id", held_out().alias("held_out"),
        toxicity.toxicity(toxicity_model(spark, folder), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into binary shards, then read every document back by key."""
    target = staging.new_folder(spark, "token-ids")
    shards = token_store.write_token_shards(documents(spark, folder), target,
                                            tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_store.read_token_shards(shards, target)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of power-of-two lengths, none crossing documents."""
    pieces = packing.pack_documents(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans, and a digest of the fixed kinds."""
    found = secrets.find_secrets(documents(spark, folder))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s.kind != "named")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(written(fixed), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
                        count("named"))


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.find_licences(documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose two-word shingles agree to four fifths; the smallest id stays."""
    return near_duplicates.near_duplicates(documents(spark, folder), shingle=2, percent=80)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that repeat anywhere."""
    cleaned = repeated_passages.remove_repeats(documents(spark, folder), window=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def align_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary line up in every document."""
    aligned = alignment.align_tokenizers(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"),
                                         tokenizer_path("piece_bpe_32k.model"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold runs of ten words of benchmark items, and of which items."""
    found = phrase_index.find_benchmark(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"),
                                        window=10)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id.cast("string"))))
    hit = phrase_index.covered(F.col("matches"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
