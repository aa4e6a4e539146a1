"""Remove passages that repeat, within a document or across documents.

Documents are dealt into shards of bounded size. Each shard sends the hashes of its distinct
word windows, sorted into blocks by value, to the tasks that own those values; they answer
with one bit per hash, whether another shard sent it too. That confirms which windows recur.
Recurring windows that follow one another form a passage. Each shard compiles its passages
into an Aho-Corasick automaton over words and streams all its documents through it; every
word inside a match is removed.

Texts are shuffled once and read twice. A passage that very many documents share is sent once
by each shard.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_CHARACTERS = 8_000_000
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_BACK = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of the base, modulo 2^64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class ShardWords:
    """The words of a shard's texts as numbers, and the hashes of its windows."""

    def __init__(self, texts: list[str | None], window: int):
        self.words, numbers = [(t or "").encode().split() for t in texts], {}
        self.ends = np.cumsum([0, *map(len, self.words)])
        self.codes = np.fromiter((numbers.setdefault(w, len(numbers)) for ws in self.words for w in ws), np.int64,
                                 int(self.ends[-1]))
        known = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
        n = len(self.codes)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(known[self.codes] * _powers(_STEP, n), dtype=np.uint64)])
        owner = np.repeat(np.arange(len(self.words)), np.diff(self.ends))
        last = max(0, n - window + 1)
        self.starts = np.flatnonzero(owner[:last] == owner[n - last:])  # windows inside one document
        hashes = ((sums[window:] - sums[:last]) * _powers(_BACK, last))[self.starts] if last else np.zeros(0, np.uint64)
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        self.distinct, self.of, self.times = np.unique(hashes ^ (hashes >> np.uint64(29)), return_inverse=True,
                                                       return_counts=True)

    def blocks(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Which of n blocks of equal value ranges hold hashes, and their edges in ``distinct``."""
        width = np.uint64(((1 << 64) - 1) // n)
        numbers, starts = np.unique(np.minimum(self.distinct // width, np.uint64(n - 1)), return_index=True)
        return numbers.astype(np.int64), np.append(starts, len(self.distinct))

    def passages(self, recurs: np.ndarray, window: int) -> list[tuple[int, int]]:
        """``(start, end)`` of the words covered by consecutive recurring windows."""
        at = self.starts[recurs[self.of]]
        if not len(at):
            return []
        owner = np.searchsorted(self.ends, at, side="right")
        breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(owner) != 0)) + 1
        return [(int(run[0]), int(run[-1]) + window) for run in np.split(at, breaks)]


def covered_words(shard: ShardWords, passages: list[tuple[int, int]]) -> np.ndarray:
    """Which words lie in an occurrence of any of the passages."""
    depth = np.zeros(len(shard.codes) + 1, np.int64)
    if passages:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        codes = shard.codes.tolist()
        for start, end in passages:
            automaton.add_word(tuple(codes[start:end]), end - start)
        automaton.make_automaton()
        for first, last in zip(shard.ends[:-1].tolist(), shard.ends[1:].tolist()):
            for end, length in automaton.iter(tuple(codes[first:last])):
                depth[first + end + 1 - length] += 1
                depth[first + end + 1] -= 1
    return np.cumsum(depth[:-1]) > 0


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept`` (the text that stays).

    A word is removed when it lies in a run of ``window`` words that also starts anywhere else
    in the input. Words are what lies between ASCII white space, compared unchanged; kept words
    are joined by one space. All occurrences go, the first one too. Null texts have no words,
    repeated rows repeat each other's passages, and other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    n = int(size // SHARD_CHARACTERS + 1)
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int").alias("shard"))

    def send(table: pa.Table) -> pa.Table:
        shard = ShardWords(table["text"].to_pylist(), window)
        full, edges = shard.blocks(n)
        parts = [shard.distinct[first:last].tobytes() for first, last in zip(edges[:-1], edges[1:])]
        return pa.table({"block": pa.array(full, pa.int32()), "sender": table["shard"].slice(0, 1).take(
            pa.array(np.zeros(len(full), np.int64))), "hashes": pa.array(parts, pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()]
        _, of, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        bits = np.split(times[of] > 1, np.cumsum([len(p) for p in parts])[:-1])
        return pa.table({"shard": table["sender"], "block": table["block"],
                         "bits": pa.array([np.packbits(b).tobytes() for b in bits], pa.binary())})

    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        shard = ShardWords(table["text"].to_pylist(), window)
        (full, edges), recurs = shard.blocks(n), shard.times > 1
        for at, bits in zip(np.searchsorted(full, answers["block"].to_numpy()), answers["bits"].to_pylist()):
            part = recurs[edges[at]:edges[at + 1]]
            part |= np.unpackbits(np.frombuffer(bits, np.uint8), count=len(part)).astype(bool)
        gone = covered_words(shard, shard.passages(recurs, window))
        kept, removed = [], []
        for words, first, last in zip(shard.words, shard.ends[:-1], shard.ends[1:]):
            out = gone[first:last]
            removed.append(int(out.sum()))
            kept.append(b" ".join([w for w, x in zip(words, out.tolist()) if not x] if removed[-1] else words))
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(np.diff(shard.ends), pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    blocks = dealt.groupBy("shard").applyInArrow(send, "block int, sender int, hashes binary")
    answers = blocks.groupBy("block").applyInArrow(answer, "shard int, block int, bits binary")
    return dealt.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(
        clean, f"doc_id {id_type}, n_words long, n_removed long, kept string")
