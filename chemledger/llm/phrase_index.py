"""Find the texts of a benchmark in a training corpus with a stored positional index.

``write_index`` cuts the corpus into segments of bounded size and writes, for every segment
and term, the sorted places where the term stands. A search reads only the lists of its own
terms, brings those of one segment together, and starts every phrase from the term that is
rarest there: its places, less its offset in the phrase, are the candidates, and the lists of
the other terms are intersected with them one by one, each shifted by its own offset. The
same lists answer which words stand near each other, in any order.

Words are runs of letters, digits and characters outside ASCII, with A-Z in lower case. The
benchmark is taken in blocks of bounded size; only one block's phrases are sent to the tasks
at a time, however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemledger.llm.staging import new_folder

SEGMENT_CHARACTERS = 8_000_000
BLOCK_CHARACTERS = 4_000_000
CANDIDATES = 4_000_000  # held at once while intersecting
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_MATCHES = "array<struct<item_id: {}, start: long, end: long>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def _segment(number: int, ids: pa.Array, texts: list[str | None], schema: pa.Schema) -> pa.RecordBatch:
    """The index rows of one segment. One free place lies between documents, so that no phrase
    runs from one into the next. The row of the empty term lists the documents."""
    words, numbers = [words_of(t) for t in texts], {}
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for ws in words for w in ws), np.int32, int(sizes.sum()))
    places = (np.arange(len(codes)) + np.repeat(np.arange(len(words)), sizes)).astype(np.int32)
    ends = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(numbers)))]).astype(np.int32) * 4
    lists = pa.Array.from_buffers(pa.binary(), len(numbers), [
        None, pa.py_buffer(ends), pa.py_buffer(places[np.argsort(codes, kind="stable")])])
    n = len(numbers)
    whole = lambda values: pa.concat_arrays([pa.nulls(n, pa.list_(values.type)),
                                             pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)])
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(n + 1, number)), pa.array([*numbers, b""], pa.binary()).cast(pa.string()),
        pa.concat_arrays([lists, pa.array([None], pa.binary())]), whole(ids), whole(pa.array(sizes))], schema=schema)


def write_index(docs: DataFrame, folder: str) -> DataFrame:
    """Write the index of all whole texts to a new folder and return it as a table.

    ``segment``, ``term``, ``places`` (32-bit numbers), and in the rows of the empty term
    ``doc_ids`` and ``sizes``, the documents of the segment and their words. Null texts have no
    words; repeated rows are indexed as often as they occur; other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, texts, first, held = batch.column("doc_id"), batch.column("text").to_pylist(), 0, 0
            schema = pa.schema([("segment", pa.int64()), ("term", pa.string()), ("places", pa.binary()),
                                ("doc_ids", pa.list_(ids.type)), ("sizes", pa.list_(pa.int64()))])
            for last, text in enumerate(texts, 1):
                held += len(text or "")
                if held >= SEGMENT_CHARACTERS or last == len(texts):
                    yield _segment((task << 32) + made, ids[first:last], texts[first:last], schema)
                    first, held, made = last, 0, made + 1

    docs.select("doc_id", "text").mapInArrow(
        index, f"segment long, term string, places binary, doc_ids array<{id_type}>, sizes array<long>",
    ).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


class SegmentLists:
    """The place lists of one segment for the terms of a search."""

    def __init__(self, table: pa.Table, codes: dict[str, int]):
        terms = table["term"].to_pylist()
        at = terms.index("")
        self.doc_ids = table["doc_ids"].combine_chunks()[at].values
        self.sizes = np.array(table["sizes"][at].as_py(), np.int64)
        self.starts = np.cumsum([0, *(self.sizes[:-1] + 1)])
        self.span = int(self.sizes.sum()) + len(self.sizes) + 1
        lists = [np.frombuffer(p or b"", np.int32) for p in table["places"].to_pylist()]
        self.counts = np.fromiter(map(len, lists), np.int64, len(lists))
        self.edges = np.concatenate([[0], np.cumsum(self.counts)])
        self.places = np.concatenate(lists).astype(np.int64)
        self.keys = self.places + np.repeat(np.arange(len(lists)), self.counts) * self.span  # sorted
        self.list_of = np.full(len(codes) + 1, -1)  # by the search's number of a term
        self.list_of[[codes[t] for t in terms if t]] = [i for i, t in enumerate(terms) if t]

    def holds(self, lists: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Whether each list has the place."""
        wanted = lists * self.span + places
        at = np.searchsorted(self.keys, wanted)
        return self.keys[np.minimum(at, len(self.keys) - 1)] == wanted

    def of(self, i: int) -> np.ndarray:
        return self.places[self.edges[i]:self.edges[i + 1]]


@dataclass
class Phrases:
    """A block of benchmark texts: their terms, and each text as numbers of terms."""

    ids: list
    codes: dict[str, int]
    texts: list[np.ndarray]

    @classmethod
    def of(cls, rows: list) -> "Phrases":
        codes: dict[str, int] = {}
        split = [(i, words_of(text)) for i, text in rows]
        texts = [np.array([codes.setdefault(w.decode(), len(codes)) for w in words], np.int64) for _, words in split]
        return cls([i for i, _ in split], codes, texts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Every run of ``size`` words as a row of term numbers, and the text it is from. A
        shorter text is one run, filled up with -1."""
        rows, owner = [np.zeros((0, size), np.int64)], []
        for i, t in enumerate(self.texts):
            if len(t):
                rows.append(np.lib.stride_tricks.sliding_window_view(t, size) if len(t) >= size
                            else np.pad(t, (0, size - len(t)), constant_values=-1)[None])
                owner += [i] * len(rows[-1])
        return np.concatenate(rows), np.array(owner, np.int64)


Found = tuple[np.ndarray, np.ndarray, np.ndarray]  # text, first place, place after the last


def exact_phrases(size: int) -> Callable[[Phrases], Callable[[SegmentLists], Found]]:
    """Search for all runs of ``size`` words."""
    def prepare(phrases: Phrases):
        windows, owner = phrases.windows(size)
        lengths = (windows >= 0).sum(1)

        def search(segment: SegmentLists) -> Found:
            lists = segment.list_of[windows]
            whole = np.flatnonzero(((lists >= 0) | (windows < 0)).all(1) & (lengths > 0))
            counts = np.where(windows[whole] < 0, np.iinfo(np.int64).max, segment.counts[lists[whole]])
            order, least = np.argsort(counts, axis=1, kind="stable"), counts.min(1, initial=np.iinfo(np.int64).max)
            found = []
            for part in np.split(np.arange(len(whole)), np.flatnonzero(np.diff(np.cumsum(least) // CANDIDATES)) + 1):
                row = np.repeat(part, least[part])  # one candidate for each place of the rarest term
                nth = np.arange(len(row)) - np.repeat(np.cumsum(least[part]) - least[part], least[part])
                first = segment.edges[lists[whole[row], order[row, 0]]]
                start = segment.places[first + nth] - order[row, 0]
                for k in range(1, size):
                    offset = order[row, k]
                    term = windows[whole[row], offset]
                    keep = (term < 0) | (start >= 0) & segment.holds(segment.list_of[term], start + offset)
                    row, start = row[keep], start[keep]
                found.append((owner[whole[row]], start, start + lengths[whole[row]]))
            return tuple(np.concatenate(x) for x in zip(*found))
        return search
    return prepare


def words_near(within: int) -> Callable[[Phrases], Callable[[SegmentLists], Found]]:
    """Search for stretches of at most ``within`` words that hold every word of a text, in any
    order; of those with the same first word, the shortest."""
    def prepare(phrases: Phrases):
        wanted = [np.unique(t) for t in phrases.texts]

        def search(segment: SegmentLists) -> Found:
            found = [(np.zeros(0, np.int64),) * 3]
            for i, terms in enumerate(wanted):
                lists = segment.list_of[terms]
                if not 0 < len(lists) <= within or (lists < 0).any():
                    continue
                lists = lists[np.argsort(segment.counts[lists], kind="stable")]
                last = np.unique(np.concatenate([segment.of(k) for k in lists]))
                first = last
                for k in lists:  # the latest place of each term at or before the end, rarest first
                    at = np.searchsorted(segment.of(k), last, side="right") - 1
                    first = np.where(at < 0, -within, np.minimum(first, segment.of(k)[at]))
                    near = last - first < within
                    first, last = first[near], last[near]
                same = np.searchsorted(segment.starts, first, "right") == np.searchsorted(segment.starts, last, "right")
                start, at = np.unique(first[same], return_index=True)
                found.append((np.full(len(start), i), start, last[same][at] + 1))
            return tuple(np.concatenate(x) for x in zip(*found))
        return search
    return prepare


def _matches(segment: SegmentLists, phrases: Phrases, found: Found, item_type: pa.DataType) -> pa.Array:
    """Per document its matches, with places counted from its first word; runs of one text
    that overlap or touch are joined."""
    text, start, end = found
    doc = np.searchsorted(segment.starts, start, side="right") - 1
    order = np.lexsort((start, text, doc))
    text, start, end, doc = text[order], start[order], end[order], doc[order]
    new = np.ones(len(text), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (text[1:] != text[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    upto = np.maximum.reduceat(end, first) if len(first) else end
    ids = pa.array(phrases.ids, item_type).take(pa.array(text[first]))
    at = doc[first]
    spans = pa.StructArray.from_arrays([ids, pa.array(start[first] - segment.starts[at]),
                                        pa.array(upto - segment.starts[at])], ["item_id", "start", "end"])
    edges = np.searchsorted(at, np.arange(len(segment.sizes) + 1))
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), spans)


def find(index: DataFrame, items: DataFrame, search: Callable) -> DataFrame:
    """``doc_id, n_words, matches`` for every indexed document.

    ``items`` has ``item_id`` and ``text``. ``search`` is ``exact_phrases(n)`` or
    ``words_near(n)``. A match gives the ``item_id``, the first word and the word after the
    last, counted from 0. Items that are null or hold no word match nothing; repeated items
    repeat their matches.
    """
    spark = index.sparkSession
    doc_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    item_type = items.schema["item_id"].dataType.simpleString()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = int(size // BLOCK_CHARACTERS + 1)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))

    def part(i: int) -> DataFrame:
        phrases = Phrases.of([tuple(r) for r in items.filter(block == i).select("item_id", "text").collect()])
        sent = spark.sparkContext.broadcast(phrases)
        terms = spark.createDataFrame([(t,) for t in ["", *phrases.codes]], "term string")

        def run(table: pa.Table) -> pa.Table:
            asked = sent.value
            segment = SegmentLists(table, asked.codes)
            docs = len(segment.sizes)
            wanted = pa.array([], pa.int64()).type if item_type in ("bigint", "long") else pa.array(asked.ids).type
            return pa.table({
                "segment": table["segment"].slice(0, 1).take(pa.array(np.zeros(docs, np.int64))),
                "row": pa.array(np.arange(docs)), "doc_id": segment.doc_ids, "n_words": pa.array(segment.sizes),
                "matches": _matches(segment, asked, search(asked)(segment), wanted)})

        return index.join(F.broadcast(terms), "term", "left_semi").groupBy("segment").applyInArrow(
            run, f"segment long, row long, doc_id {doc_type}, n_words long, matches {_MATCHES.format(item_type)}")

    found = part(0)
    for i in range(1, n):
        found = found.unionByName(part(i))
    if n > 1:
        found = found.groupBy("segment", "row").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("matches")).alias("matches"))
    return found.select("doc_id", "n_words", "matches")


def covered(matches: Column) -> Column:
    """How many words lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.start.alias("start"), m.end.alias("end"))))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(spans, zero, lambda a, s: F.struct(
        (a.n + F.greatest(F.lit(0), s.end - F.greatest(a.upto, s.start))).alias("n"),
        F.greatest(a.upto, s.end).alias("upto")), lambda a: a.n)


def find_benchmark(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Index the documents in the shared folder and find every run of ``window`` words of the items."""
    return find(write_index(docs, new_folder(docs.sparkSession, "phrase-index")), items, exact_phrases(window))
