"""Align the tokens of two tokenizers over every text.

Both sides of a text are given as the ends of their tokens, in bytes. Where both end together,
the text is cut into groups. Most groups hold one token of each side, so the search keeps to a
diagonal: with the current shift between the two indexes it compares ever longer slices of ends,
then halves the step to find the first that differ, and jumps over the whole stretch. Groups that
aren't one to one are walked token by token, and the shift after them is the next diagonal.

Neither tokenizer joins characters across a single space or line end, so a word has the same
tokens and groups wherever it stands. A task therefore aligns each distinct word of a block of
documents once, all of them in one long text, and a document's groups are those of its words.
A text with other white space is taken as one word.

For every pair of ids whose tokens share bytes, the documents that hold it are counted over the
corpus. A task counts the pairs of its own block once and gets back only their totals, so the
table of pairs never has to fit anywhere whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemledger.llm.staging import stage
from chemledger.llm.tokens import byte_characters

BLOCK_CHARACTERS = 8_000_000
# How byte-level vocabularies of this kind cut a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups string"
_models: dict = {}


def common_ends(a: list[int], b: list[int]) -> list[int]:
    """Stretches ``i, j, n``, one after the other: the ends ``a[i:i+n]`` and ``b[j:j+n]`` are equal.
    All common ends of the two ascending lists, which must close with the same one."""
    found, i, j, n = [], 0, 0, len(a)
    while i < n:
        while a[i] != b[j]:  # an irregular group: the side that is behind moves on
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        start, shift, step = i, j - i, 4
        while a[i:i + step] == b[i + shift:i + shift + step] and i < n:
            i += step
            step *= 2
        while step := step // 2:
            if a[i:i + step] == b[i + shift:i + shift + step]:
                i += step
        i = i if i < n else n
        found += (start, start + shift, i - start)
        j = i + shift
    return found


@dataclass
class Aligned:
    """The alignments of a block of documents. Links are sorted by document and pair: ``document``
    holds a link between the ids ``pairs[pair]`` (``a << 32 | b``) ``times`` times."""

    counts: np.ndarray  # per document: tokens of side a and b, groups, links
    groups: list[str]
    pairs: np.ndarray
    document: np.ndarray
    pair: np.ndarray
    times: np.ndarray


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``size`` of them, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Aligner:
    """Encodes texts with a byte-level BPE file (side a), whose ids follow the order of its merges,
    and a SentencePiece model (side b), and aligns the two."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece
        import tiktoken

        with open(byte_level, encoding="utf-8") as f:
            model = json.load(f)["model"]
        merged = ["".join(m).replace(" ", "") for m in model["merges"]]
        back = {c: b for b, c in byte_characters().items()}
        if [model["vocab"][m] for m in merged] != list(range(len(back), len(back) + len(merged))):
            raise ValueError(f"the ids of {byte_level} don't follow its merges")
        self.bytes_a = [bytes([back[c] for c in t]) for t in
                        sorted([*back, *merged], key=model["vocab"].__getitem__)]
        self.a = tiktoken.Encoding("side-a", pat_str=WORDS, special_tokens={},
                                   mergeable_ranks={t: i for i, t in enumerate(self.bytes_a)})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(names)]
        self.by_word = not any("▁" in p.lstrip("▁") for p in names)
        self.length_a, self.length_b = (np.fromiter(map(len, t), np.int64) for t in (self.bytes_a, self.bytes_b))
        # Each id as it is written inside a group, at the end of its side, and at the end of a word.
        self.written = [f"{i}{mark}" for t, end in ((self.bytes_a, "|"), (self.bytes_b, ";"))
                        for i in range(len(t)) for mark in (",", end, "\n")]

    def words(self, text: str | None) -> list[str]:
        """The text after a space, cut before every space and line end; uncut where it has other white space."""
        if not text:
            return []
        words = text.replace("\n", " \n").split(" ")
        return words if self.by_word and "" not in words and len(words) == len(text.split()) else [" " + text]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Ids of each word on both sides, and whether both give back its bytes."""
        whole = [w if w[0] in " \n" else " " + w for w in words]
        a = list(map(self.a.encode_ordinary, whole))
        # The model puts a space before every text.
        b = [ids if w[0] == " " else ids[1:] for w, ids in zip(
            whole, self.b.encode([w.removeprefix(" ") for w in whole], num_threads=1))]
        right = [b"".join([self.bytes_a[i] for i in x]) == w.encode() == b"".join([self.bytes_b[i] for i in y])
                 for w, x, y in zip(whole, a, b)]
        return a, b, np.array(right, bool)

    def align(self, texts: list[str | None]) -> Aligned:
        """Documents with a word that a side doesn't give back have no tokens."""
        numbers: dict[str, int] = {}
        split = [[numbers.setdefault(w, len(numbers)) for w in self.words(t)] for t in texts]
        a, b, right = self.encode(list(numbers))
        split = [words if right[words].all() else [] for words in split]
        place = np.cumsum(right) - 1  # of a word among those given back
        ids_a, ids_b = (np.fromiter(chain.from_iterable(compress(x, right)), np.int64) for x in (a, b))
        n_a, n_b = (np.fromiter(map(len, compress(x, right)), np.int64) for x in (a, b))
        end_a, end_b = np.cumsum(self.length_a[ids_a]), np.cumsum(self.length_b[ids_b])
        start_a, start_b, size = np.array(common_ends(end_a.tolist(), end_b.tolist()), np.int64).reshape(-1, 3).T
        last_a, last_b = _ranges(start_a, size), _ranges(start_b, size)

        # Cut wherever a token ends, the text falls into links: pieces in one token of either side.
        word_a, word_b = np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)
        alone = np.ones(len(ids_b), bool)
        alone[last_b] = False
        pairs, pair = np.unique(np.concatenate([
            ids_a << 32 | ids_b[np.searchsorted(end_b, end_a)],
            ids_a[np.searchsorted(end_a, end_b[alone])] << 32 | ids_b[alone]]), return_inverse=True)
        word = np.concatenate([word_a, word_b[alone]])
        pair, n_links = pair[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(n_a))

        # Written out, a group's tokens of side a come before those of side b.
        marks_a, marks_b = 3 * ids_a, 3 * (ids_b + len(self.bytes_a))
        marks_a[last_a] += 1
        marks_b[last_b] += 1
        marks_b[np.cumsum(n_b) - 1] += 1
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + np.repeat(np.append(0, last_b + 1)[:-1], np.diff(last_a, prepend=-1))] = marks_a
        order[np.arange(len(ids_b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))] = marks_b
        written = "".join(map(self.written.__getitem__, order.tolist())).split("\n")

        document = np.repeat(np.arange(len(texts)), list(map(len, split)))
        held = place[np.fromiter(chain.from_iterable(split), np.int64)]
        n_groups = np.bincount(word_a[last_a], minlength=len(n_a))
        counts = np.array([np.bincount(document, n[held], len(texts)) for n in (n_a, n_b, n_groups, n_links)], np.int64)
        links = np.repeat(document, n_links[held]) * max(1, len(pairs)) + pair[
            _ranges((np.cumsum(n_links) - n_links)[held], n_links[held])]
        links, times = np.unique(links, return_counts=True)
        groups = [";".join([written[w] for w in place[words].tolist()]) if words else "" for words in split]
        return Aligned(counts, groups, pairs, *np.divmod(links, max(1, len(pairs))), times)


def _aligner(byte_level: str, pieces: str) -> Aligner:
    if (byte_level, pieces) not in _models:
        _models[byte_level, pieces] = Aligner(byte_level, pieces)
    return _models[byte_level, pieces]


def _pack(numbers: np.ndarray) -> bytes:
    return zlib.compress(numbers.astype(np.uint32).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint32)


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, digest: bool = False) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``.

    Texts are read with a space before them. ``groups`` lists the aligned ids, ``a1,a2|b1;a3|b2``;
    with ``digest`` it is the SHA-256 of that instead. A link is a pair of tokens that share bytes;
    its count is the number of documents where its two ids are linked. ``count_sum`` adds the
    counts of a document's links, and ``n_best`` is how many of them have the highest count of
    their side-a id. Texts that are null, empty or not given back byte for byte by both tokenizers
    have no tokens: zeros and an empty ``groups``. Repeated rows count as documents of their own.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"block long, doc_id {id_type}, {_DOCUMENT}, links binary, times binary, pairs array<long>, "
              "documents array<long>")

    def block_rows(number: int, ids: pa.Array, found: Aligned) -> pa.RecordBatch:
        """The documents of a block, with links as places in the block's list of pairs, and a
        last row with that list and the number of its documents that hold each pair."""
        n, edges = len(ids), np.searchsorted(found.document, np.arange(len(ids) + 1))
        text = [hashlib.sha256(g.encode()).hexdigest() if digest and g else g for g in found.groups]
        packed = lambda x: pa.array([*(_pack(x[i:j]) for i, j in zip(edges, edges[1:])), None], pa.binary())
        one = lambda x: pa.ListArray.from_arrays(pa.array([0] * (n + 1) + [len(x)], pa.int32()), pa.array(x, pa.int64()))
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(n + 1, number)), pa.concat_arrays([ids, pa.nulls(1, ids.type)]),
            *(pa.array([*c.tolist(), None], pa.int64()) for c in found.counts), pa.array([*text, None], pa.string()),
            packed(found.pair), packed(found.times), one(found.pairs), one(np.bincount(found.pair, minlength=len(found.pairs))),
        ], names=[c.split()[0] for c in schema.split(", ")])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task, made = _aligner(byte_level, pieces), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, texts, first, size = batch.column("doc_id"), batch.column("text").to_pylist(), 0, 0
            for last, text in enumerate(texts, 1):
                size += len(text or "")
                if size >= BLOCK_CHARACTERS or last == len(texts):
                    yield block_rows((task << 32) + made, ids[first:last], aligner.align(texts[first:last]))
                    first, size, made = last, 0, made + 1

    aligned = stage(docs.select("doc_id", "text").mapInArrow(align, schema), "aligned")
    held = aligned.filter(F.col("n_a").isNull()).select(
        "block", F.explode(F.arrays_zip("pairs", "documents")).alias("p")).select("block", "p.pairs", "p.documents")
    totals = held.groupBy("pairs").agg(F.sum("documents").alias("total"))
    side_a = F.shiftright("pairs", 32).alias("id_a")
    highest = totals.groupBy(side_a).agg(F.max("total").alias("highest"))
    totals = totals.withColumn("id_a", side_a).join(highest, "id_a").select(
        "pairs", "total", (F.col("total") == F.col("highest")).alias("best"))
    answers = held.select(F.col("block").alias("asked_by"), "pairs").join(totals, "pairs")

    def count(table: pa.Table, answer: pa.Table) -> pa.Table:
        order = np.argsort(answer["pairs"].to_numpy())
        total, best = answer["total"].to_numpy()[order], answer["best"].to_numpy(zero_copy_only=False)[order]
        n_best, sums = [], []
        for links, times in zip(table["links"], table["times"]):
            at, times = _unpack(links.as_py()), _unpack(times.as_py()).astype(np.int64)
            n_best.append(int(times[best[at]].sum()))
            sums.append(int(times @ total[at]))
        kept = table.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        return (kept.append_column("n_best", pa.array(n_best, pa.int64()))
                .append_column("count_sum", pa.array(sums, pa.int64())).append_column("groups", table["groups"]))

    documents = aligned.filter(F.col("n_a").isNotNull()).drop("pairs", "documents")
    return documents.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(
        count, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
               "groups string")
