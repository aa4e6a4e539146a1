"""Near-duplicate documents: a Hamming join of MinHash signatures, confirmed on full shingle sets.

A signature has SYMBOLS MinHash values of 8 bits. At similarity s two signatures differ in
about (1 - s) of them. Cut into CHUNKS = 12 chunks, two signatures within ``MAX_ERRORS`` = 23
errors have at most one error in some chunk. So each chunk is a join key once for every place its
error could be at, with that place left out, and all pairs within 23 errors meet under some key.
Most pairs with more errors meet too, as errors seldom fall two to every chunk: documents at 0.8
fail to meet about once in 3 million times. Pairs that meet are compared exactly up to
``COMPARED`` = 32 errors, which documents at 0.8 exceed less often than that.

Nothing is emitted per pair. Under a key every document meets only the smallest document
there, its pivot, and documents with a common pivot form a neighbourhood. Neighbourhoods are
cut into blocks that all hold the pivot. Tasks compare the documents of a block, first by
signature, then exactly by matrix products over shared shingles, and return the links of a
spanning forest. What is linked to the pivot is connected across blocks, so the work on a large
group of near copies grows with its size; only documents not linked to their pivot still meet
the other blocks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemledger.operators.components import connected_components
from chemledger.operators.numbering import number_rows
from chemledger.llm.staging import stage

SYMBOLS, CHUNKS, MAX_ERRORS, COMPARED = 64, 12, 23, 32
BLOCK = 512  # documents of a neighbourhood in one block
ROWS_AT_ONCE = 1024  # rows of paired blocks a task holds at a time, on average
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_RNG = np.random.default_rng(20)
_FACTORS = _RNG.integers(1, 1 << 63, SYMBOLS, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _RNG.integers(0, 1 << 63, SYMBOLS, dtype=np.uint64)
_PLACE = _RNG.integers(1, 1 << 63, SYMBOLS, dtype=np.uint64) | np.uint64(1)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Distinct 64-bit hashes of the runs of ``size`` words, A-Z lower-cased, ascending.

    A text with fewer words is one shingle, a text without words none.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if len(words) < size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], np.uint64)
    codes: dict[bytes, int] = {}
    at = np.array([codes.setdefault(w, len(codes)) for w in words])
    known = np.fromiter(map(xxhash.xxh64_intdigest, codes), np.uint64, len(codes))[at]
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ known[i:len(known) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(held: np.ndarray) -> np.ndarray:
    """SYMBOLS MinHash values, 8 bits of each."""
    lows = np.empty(SYMBOLS, np.uint64)
    for i in range(SYMBOLS):
        lows[i] = ((held ^ _SHIFTS[i]) * _FACTORS[i] >> np.uint64(16)).min()
    return ((lows * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(56)).astype(np.uint8)


def error_keys(signatures: np.ndarray) -> np.ndarray:
    """Join keys of signatures (one a row): each chunk with each one of its symbols left out."""
    terms = (signatures.astype(np.uint64) + np.uint64(1)) * _PLACE
    terms = (terms ^ (terms >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = []
    for chunk in np.array_split(np.arange(SYMBOLS), CHUNKS):
        whole = terms[:, chunk].sum(1, dtype=np.uint64)
        keys += [(whole - terms[:, i]) * np.uint64(0x94D049BB133111EB) + np.uint64(i) for i in chunk]
    return np.stack(keys, 1).view(np.int64)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, class, signature``; documents with equal shingle sets share a class."""

    def sketch(batches):
        for batch in batches:
            sets = [shingles(t, size) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets], pa.binary()),
                 pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "class", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, class binary, signature binary")


def _neighbourhoods(classes: DataFrame) -> DataFrame:
    """``pivot, node, signature``: each class with every pivot it meets under a key."""

    def keys(batches):
        for batch in batches:
            if batch.num_rows:
                signs = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, SYMBOLS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(error_keys(signs).ravel()), batch.column(0).take(
                        pa.array(np.repeat(np.arange(len(signs)), SYMBOLS)))], names=["key", "node"])

    keyed = classes.select("node", "signature").mapInArrow(keys, "key long, node long")
    pivots = (keyed.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
              .filter(F.col("pivot") < F.col("last")).drop("last"))
    met = keyed.join(pivots, "key").select("pivot", "node").distinct()
    return met.join(classes.select("node", "signature"), "node")


def _home_blocks(members: DataFrame) -> DataFrame:
    """Each member in one block of its neighbourhood, and the pivot in every one."""
    blocks = members.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.array(F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    return (members.join(blocks, "pivot")
            .withColumn("low", F.explode(F.when(F.col("node") == F.col("pivot"), every).otherwise(own)))
            .withColumn("high", F.col("low")))


def _open_blocks(home: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs of blocks still to compare in neighbourhoods of several blocks.

    Members linked to their pivot are connected already. The others are open: they get blocks
    of their own, and only pairs with an open block are left.
    """
    joined = links.filter(F.col("a") == F.col("pivot")).select("pivot", F.col("b").alias("node"), F.lit(True).alias("joined"))
    is_pivot = F.col("node") == F.col("pivot")
    members = (home.filter((F.col("blocks") > 1) & (~is_pivot | (F.col("low") == 0)))
               .select("pivot", "node", "signature").join(joined, ["pivot", "node"], "left")
               .withColumn("open", F.col("joined").isNull() & ~is_pivot))
    blocks = members.groupBy("pivot").agg(
        F.ceil(F.count_if("open") / BLOCK).cast("int").alias("n_open"),
        F.ceil(F.count_if(~F.col("open")) / BLOCK).cast("int").alias("n_joined")).filter(F.col("n_open") > 0)
    spread, n_open, n_joined = F.xxhash64("node"), F.col("n_open"), F.col("n_joined")
    own = F.when(F.col("open"), F.pmod(spread, n_open)).otherwise(n_open + F.pmod(spread, n_joined)).cast("int")
    partners = F.when(F.col("open"), n_open + n_joined).otherwise(n_open)
    return (members.join(blocks, "pivot").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), partners - 1)))
            .select("pivot", "node", "signature", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high")))


def _runs(table: pa.Table, names: list[str]):
    """Slices of consecutive rows that agree in the named integer columns."""
    keys = np.stack([table[n].to_numpy() for n in names], 1)
    edges = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
    for start, end in zip([0, *edges], [*edges, len(keys)]):
        yield table.slice(start, end - start)


def _dealt(rows: DataFrame) -> DataFrame:
    """``rows`` with a ``batch`` that keeps each pair of blocks together."""
    batches = F.lit(rows.count() // ROWS_AT_ONCE + 1)
    return rows.withColumn("batch", F.pmod(F.xxhash64("pivot", "low", "high"), batches).cast("int"))


def _by_pair(rows: DataFrame, work, schema: str) -> DataFrame:
    """``work`` on each pair of blocks; a batch holds many small pairs."""
    names = ["pivot", "low", "high"]

    def each(table: pa.Table) -> pa.Table:
        table = table.sort_by([(n, "ascending") for n in [*names, "node"]])  # the pivot comes first
        return pa.concat_tables([work(run) for run in _runs(table, names)])

    return rows.groupBy("batch").applyInArrow(each, schema)


def _close_by_signature(run: pa.Table) -> pa.Table:
    """Members of a pair of blocks that are within the signature threshold of another one."""
    signs = np.frombuffer(b"".join(run["signature"].to_pylist()), np.uint8).reshape(-1, SYMBOLS)
    near = np.zeros(len(signs), bool)
    for i in range(0, len(signs), 64):
        same = (signs[i:i + 64, None, :] == signs[None]).sum(2, dtype=np.uint8)
        near[i:i + 64] = (same >= SYMBOLS - COMPARED).sum(1) > 1  # itself and one more
    return run.select(["pivot", "low", "high", "node"]).filter(pa.array(near))


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of which sets have ``100 * intersection >= percent * union``."""
    sizes = np.array([len(s) for s in sets])
    owner, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    owner, common = owner[shared], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 4096  # shingles at a time bound the memory
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[part], column[part] - start] = 1
        common += held @ held.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None] - common)


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """A star of links from the first member of each component of a boolean matrix."""
    left, links = np.ones(len(linked), bool), []
    for start in range(len(linked)):
        if left[start]:
            reached = np.zeros(len(linked), bool)
            reached[start], front = True, np.array([start])
            while len(front):
                new = linked[front].any(0) & ~reached
                reached |= new
                front = np.flatnonzero(new)
            left &= ~reached
            links += [(start, int(i)) for i in np.flatnonzero(reached) if i != start]
    return links


def _links(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """``pivot, a, b``: confirmed links that connect the members of each pair of blocks."""
    near = stage(_by_pair(_dealt(pairs), _close_by_signature, "pivot long, low int, high int, node long"), "near")

    def with_sets(batches):
        for batch in batches:
            sets = [shingles(t, size).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.large_binary())],
                                             names=["node", "held"])

    def confirm(run: pa.Table) -> pa.Table:
        nodes = run["node"].to_numpy()
        found = similar_pairs([np.frombuffer(h, np.uint64) for h in run["held"].to_pylist()], percent)
        links = spanning_links(found)
        return pa.table({"pivot": run["pivot"].slice(0, len(links)),
                         "a": pa.array([nodes[i] for i, _ in links], pa.int64()),
                         "b": pa.array([nodes[j] for _, j in links], pa.int64())})

    wanted = near.select("node").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(wanted, "node", "left_semi")
    held = texts.mapInArrow(with_sets, "node long, held binary")
    return _by_pair(_dealt(near).join(held, "node"), confirm, "pivot long, a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``shingle``-word runs have ``100 * intersection >=
    percent * union``; ``component_id`` is the smallest id reachable over links and ``kept``
    marks that document. ``percent`` is 80 or more, which the signature threshold is made for.
    Texts that are null or without words have no shingles and are linked with nothing. Ids are
    integers; rows that share an id count as one document with its first text's links, and a
    row without an id is kept and linked with nothing. Other columns are ignored.
    """
    if percent < 80:
        raise ValueError("the signature threshold holds for 80 percent and more")
    sketches = stage(_sketches(docs, shingle), "sketches")
    full = sketches.filter(F.col("class").isNotNull() & F.col("doc_id").isNotNull())
    classes = stage(full.groupBy("class").agg(F.min_by(F.struct("doc_id", "signature"), "doc_id").alias("r"))
                    .select("class", F.col("r.doc_id").alias("node"), F.col("r.signature").alias("signature")))
    home = stage(_home_blocks(_neighbourhoods(classes)), "blocks")
    links = stage(_links(docs, home, shingle, percent), "links")
    left = stage(_open_blocks(home, links), "blocks")
    if not left.isEmpty():
        links = links.unionByName(_links(docs, left, shingle, percent))
    reached = connected_components(links)
    members = (classes.select("class", "node").join(reached, "node", "left")
               .select("class", F.coalesce("component", "node").alias("component")))
    found = sketches.join(members, "class", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents without all but one of each group, columns unchanged.

    Rows that share an id but not their text are different documents.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    texts = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", digest.alias("_digest"))
    shared = texts.groupBy("doc_id").agg(F.min("_digest").alias("a"), F.max("_digest").alias("b")).filter("a != b")
    if shared.isEmpty():
        dropped = near_duplicates(docs, shingle, percent).filter(~F.col("kept")).select(F.col("doc_id").alias("_dropped"))
        return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
    # Ids of their own for all texts, in the order of the given ones.
    numbers = stage(number_rows(texts.distinct(), ["doc_id", "_digest"], "_number")
                    .select(F.col("doc_id").alias("_dropped"), "_digest", "_number"), "numbers")
    same = (F.col("doc_id") == F.col("_dropped")) & (digest == F.col("_digest"))
    numbered = stage(docs.select("doc_id", "text").join(numbers, same).select(F.col("_number").alias("doc_id"), "text"))
    copies = near_duplicates(numbered, shingle, percent).filter(~F.col("kept")).select(F.col("doc_id").alias("_number"))
    return docs.join(numbers.join(copies, "_number", "left_semi"), same, "left_anti")
