"""Pack documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into full sequences and then into pieces whose lengths are
the powers of two that make up the rest, largest first. Every piece is a sequence of its
own, so no sequence crosses documents and none needs padding; sequences of equal length
form a bucket from which a trainer draws uniform batches. Documents are cut where they lie:
nothing is shuffled.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemledger.llm.tokens import encoder

_PIECES = "doc_id {id}, start long, length long, doc_tokens long, ids binary"


def piece_lengths(n: int, longest: int) -> list[int]:
    """Lengths of the pieces of n tokens: as many ``longest`` as fit, then falling powers of two."""
    full, rest = divmod(n, longest)
    return [longest] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, longest: int = 2048) -> DataFrame:
    """One row per piece: ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers; every
    document ends with ``end_id``, so a null or empty text is one piece of one token. The
    bucket of a sequence is its ``length``; ``longest`` must be a power of two. Repeated rows
    are packed as often as they occur. Sequence ids are unique and follow the order of the
    stored input. Other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    id_type = docs.schema["doc_id"].dataType
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows: list[tuple] = []
            ids_of = batch.column(0)
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids, start = encode(text or "") + end, 0
                n = len(ids) // 4
                for length in piece_lengths(n, longest):
                    rows.append((i, start, length, n, ids[4 * start:4 * (start + length)]))
                    start += length
            at, starts, lengths, totals, ids = map(list, zip(*rows)) if rows else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [ids_of.take(pa.array(at, pa.int64())), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(totals, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "ids"])

    return (docs.select("doc_id", F.col("text").cast("string"))
            .mapInArrow(cut, _PIECES.format(id=id_type.simpleString()))
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))


def write_buckets(pieces: DataFrame, folder: str) -> None:
    """Write packed sequences with one subfolder per sequence length."""
    pieces.write.partitionBy("length").parquet(folder)
