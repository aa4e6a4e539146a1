"""Exact duplicates: equal 128-bit content hashes, confirmed byte by byte.

Texts are grouped by their MD5 and by the text itself, so the grouping compares bytes
wherever hashes agree and a hash collision can never merge two texts. Copies collapse
before the shuffle (map-side aggregation), so a text with very many copies costs one row
per task. Every row then finds its group by two digests, without its text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemledger.llm.staging import stage


def content_hash(text: Column) -> Column:
    """128-bit MD5 of the text's UTF-8 bytes."""
    return F.unhex(F.md5(text.cast("binary")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest",
                     hasher: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the ``keep`` ("smallest" or "largest") id stays. A null
    text counts as empty, and all empty texts are one group. Rows that repeat both id and
    text are kept or dropped together. A row without an id is kept only if no equal text
    has an id; ``keep_id`` is then null. Other columns are ignored; an empty table gives
    an empty result.
    """
    choose = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    rows = rows.withColumn("hash", hasher(F.col("text")))
    groups = (rows.groupBy("hash", "text")
              .agg(choose("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    members = rows.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
    return members.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row of each text, all columns unchanged.

    Where rows repeat both id and text of the document that stays, one of them stays, whichever
    comes first.
    """
    marks = stage(exact_duplicates(docs, keep=keep).groupBy("doc_id", "text_sha256")
                  .agg(F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows"))
                  .filter(~F.col("_kept") | (F.col("_rows") > 1))
                  .select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"), "_kept"), "copies")
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    same = docs["doc_id"].eqNullSafe(marks["_id"]) & (digest == marks["_digest"])
    single, repeated = docs.join(marks, same, "left_anti"), marks.filter("_kept")
    if repeated.isEmpty():
        return single
    again = (docs.join(repeated, same, "left_semi").groupBy("doc_id", F.coalesce("text", F.lit("")))
             .agg(F.first(F.struct(*docs.columns)).alias("_row")).select("_row.*"))
    return single.unionByName(again)
