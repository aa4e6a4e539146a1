"""Token ids in binary shards with keyed access.

Documents are written in ascending id order. A shard is one file:

    raw ids | document ends | document keys | bit arrays | fingerprints | slot positions | header | header size

Ids are unsigned 16-bit integers where the vocabulary allows, else 32-bit. Ends count tokens
from the shard's start. The bit arrays and fingerprints are a minimal perfect hash of the
keys, so one document's ids are found without searching. Tasks write each shard under a
temporary name and rename it when it is complete; a repeated task writes the same shard again.
"""

from __future__ import annotations

import json
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chemledger.llm.perfect_hash import PerfectHash
from chemledger.llm.staging import stage
from chemledger.llm.tokens import encoder

NO_ID = -(1 << 63)  # stands for a null document id


def _write_shard(fs, path: str, batches, encode, end: bytes, width: str) -> tuple[int, int]:
    """Write one shard; returns its number of documents and tokens."""
    keys, ends, total = [], [], 0
    with fs.open_output_stream(path) as out:
        for batch in batches:
            keys.append(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False))
            for text in batch.column(1).to_pylist():
                ids = np.frombuffer(encode(text or "") + end, "<u4")
                out.write(ids.astype(width).tobytes())
                total += len(ids)
                ends.append(total)
        all_keys = np.concatenate(keys).astype("<i8") if keys else np.zeros(0, "<i8")
        distinct, first = np.unique(all_keys, return_index=True)
        table = PerfectHash.build(distinct)
        position = np.zeros(len(distinct), "<u4")
        position[table.find(distinct)] = first
        header = {"width": width, "tokens": total, "docs": len(all_keys), "levels": [len(x) for x in table.levels],
                  "keys": len(distinct)}
        for part in (np.array(ends, "<u8"), all_keys, *table.levels, table.fingerprints, position):
            out.write(part.tobytes())
        written = json.dumps(header).encode()
        out.write(written + len(written).to_bytes(4, "little"))
    return len(all_keys), total


def write_token_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write all documents' ids to ``folder``; returns ``shard, path, docs, tokens, first_token``.

    ``folder`` is a path or URI every executor can write. A null text counts as empty;
    every document ends with ``end_id``. Documents that share an id lie side by side, by text.
    Null ids come first. Other columns are ignored.
    """
    end = end_id.to_bytes(4, "little")

    def write(batches):
        coder = encoder(tokenizer)
        width = "<u2" if max(coder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        fs, root = pafs.FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        shard = TaskContext.get().partitionId()
        path, draft = f"{root}/shard-{shard:06d}.ids", f"{root}/.draft-{uuid.uuid4().hex}"
        n_docs, n_tokens = _write_shard(fs, draft, batches, coder.encode, end, width)
        fs.move(draft, path)
        yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int64()), "path": [path],
                                          "docs": pa.array([n_docs], pa.int64()),
                                          "tokens": pa.array([n_tokens], pa.int64())})

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    shards = stage(ordered.mapInArrow(write, "shard long, path string, docs long, tokens long"), "shards")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return shards.withColumn("first_token", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


class TokenShard:
    """One open shard."""

    def __init__(self, fs, path: str):
        self.file = fs.open_input_file(path)
        size = self.file.size()
        n = int.from_bytes(self.file.read_at(4, size - 4), "little")
        h = self.header = json.loads(self.file.read_at(n, size - 4 - n))
        self.width = np.dtype(h["width"])
        at = h["tokens"] * self.width.itemsize

        def part(kind: str, count: int) -> np.ndarray:
            nonlocal at
            raw = self.file.read_at(count * np.dtype(kind).itemsize, at)
            at += len(raw)
            return np.frombuffer(raw, kind)

        self.ends, self.keys = part("<u8", h["docs"]).astype(np.int64), part("<i8", h["docs"])
        levels = [part("<u8", c) for c in h["levels"]]
        self.table = PerfectHash(levels, part("<u4", h["keys"]))
        self.position = part("<u4", h["keys"])

    def document(self, at: int) -> np.ndarray:
        """Ids of the document at a position in storage order."""
        start = int(self.ends[at - 1]) if at else 0
        raw = self.file.read_at((int(self.ends[at]) - start) * self.width.itemsize, start * self.width.itemsize)
        return np.frombuffer(raw, self.width)

    def all_documents(self) -> np.ndarray:
        """Ids of all documents in storage order, in one read."""
        total = int(self.ends[-1]) if len(self.ends) else 0
        return np.frombuffer(self.file.read_at(total * self.width.itemsize, 0), self.width)

    def positions(self, keys: np.ndarray) -> np.ndarray:
        """Position of the first document with each key; -1 where the shard has none."""
        slots = self.table.find(keys)
        if not len(self.position):
            return slots
        return np.where(slots >= 0, self.position[slots].astype(np.int64), -1)


def read_token_shards(shards: DataFrame, folder: str) -> DataFrame:
    """One row per stored document: ``doc_id, start, n_tokens, ids_crc32``.

    One task reads one shard. Each key is looked up in its index, and the ids are those where it points;
    ``start`` counts the tokens of all documents before. The checksum is of the ids as
    little-endian unsigned 32-bit integers.
    """

    def read(batches):
        fs, _ = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shard = TokenShard(fs, path)
                first = shard.positions(shard.keys)
                # Documents that share a key follow the first of them.
                run = np.arange(len(first)) - np.searchsorted(shard.keys, shard.keys)
                at = first + run
                starts = np.concatenate([[0], shard.ends[:-1]]) if len(at) else np.zeros(0, np.int64)
                ids = shard.all_documents()
                sums = [zlib.crc32(ids[starts[p]:shard.ends[p]].astype("<u4").tobytes()) for p in at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.keys, mask=shard.keys == NO_ID), pa.array(base + starts[at], pa.int64()),
                     pa.array((shard.ends - starts)[at], pa.int64()), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    files = shards.select("path", "first_token").repartitionByRange(max(1, shards.count()), "path")
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
