"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with all their
columns; the last one returns the packed pieces. ``folder`` holds the tables the documents
came from, of which the toxicity stage reads the labels. Every stage reads all that its
predecessor kept, from a table written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemledger.llm import exact_dedup, mixing, near_duplicates, packing, queries, toxicity
from chemledger.llm.staging import stage
from chemledger.llm.tokens import tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = queries.toxicity_model(spark, folder)
    return docs.filter(toxicity.toxicity(model, F.col("text")) < queries.TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to four fifths."""
    return near_duplicates.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.apply_mix(docs, queries.SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of power-of-two lengths with their token ids."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [("toxicity", drop_toxic), ("exact duplicates", drop_copies), ("near duplicates", drop_near_copies),
          ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the folder's documents."""
    docs = queries.documents(spark, folder)
    for _, step in STAGES[:-1]:
        docs = stage(step(spark, docs, folder), "documents")
    return STAGES[-1][1](spark, docs, folder)
