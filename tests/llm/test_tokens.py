"""Encoding, packing and the token store against encoding each text in one piece."""

import struct
import zlib

import numpy as np
import pyarrow.fs as pafs
import pytest
from tokenizers import Tokenizer

from chemledger.llm import packing, token_store
from chemledger.llm.perfect_hash import PerfectHash
from chemledger.llm.staging import new_folder
from chemledger.llm.tokens import TextEncoder, tokenizer_path
from helpers import no_documents, odd_documents

TEXTS = ["", " a b", "it's a test's  x\n\ny\tz", "a\nb c", "Hello, world!?\nIt's 12 o'clock — «né»", "\n", "a\n",
         "École, ÀB… été—x <|endoftext|> a_b a.' b", "a\x1cb c", "ªº x²", "x\xa0y z", "é Éa", "日本 語。",
         "x <|endoftext|> y", "<|endoftext|>", "a<|endoftext|>b\n<|startoftext|> c"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("memory", [3, 1000])
def test_word_memory_changes_nothing(spark, name, memory):
    coder, plain = TextEncoder(tokenizer_path(name), memory=memory), Tokenizer.from_file(tokenizer_path(name))
    texts = TEXTS + [r["text"] or "" for r in odd_documents(spark).collect()]
    for text in texts + texts:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert coder.encode(text) == struct.pack(f"<{len(ids)}I", *ids)


def whole_ids(docs, name, end):
    coder = TextEncoder(tokenizer_path(name))
    return {r["doc_id"]: coder.whole(r["text"] or "") + struct.pack("<I", end) for r in docs.collect()}


def test_packing_keeps_every_id_once(spark):
    docs = odd_documents(spark, TEXTS)
    path, found = tokenizer_path("byte_bpe_50k.json"), {}
    pieces = packing.pack_documents(docs, path, end_id=1, longest=256).collect()
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert len(found.setdefault(p["doc_id"], b"")) == 4 * p["start"]
        assert len(p["ids"]) == 4 * p["length"] and p["length"] & (p["length"] - 1) == 0 and p["length"] <= 256
        found[p["doc_id"]] += p["ids"]
    assert found == whole_ids(docs, "byte_bpe_50k.json", 1)
    assert len({p["sequence_id"] for p in pieces}) == len(pieces) and not any(p["offset"] for p in pieces)
    assert packing.pack_documents(no_documents(spark), path).count() == 0


def test_token_store_round_trip(spark):
    docs = odd_documents(spark, TEXTS)
    want, start = [], 0
    for doc_id, ids in sorted(whole_ids(docs, "word_bpe_49k.json", 2).items()):
        want.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    folder = new_folder(spark, "test-ids")
    shards = token_store.write_token_shards(docs, folder, tokenizer_path("word_bpe_49k.json"), 2)
    assert sorted(map(tuple, token_store.read_token_shards(shards, folder).collect())) == want


def test_one_document_is_found_by_its_key(spark):
    docs = odd_documents(spark, TEXTS)
    folder = new_folder(spark, "test-ids")
    shards = token_store.write_token_shards(docs, folder, tokenizer_path("word_bpe_49k.json"), 2)
    want = whole_ids(docs, "word_bpe_49k.json", 2)
    for row in shards.collect():
        shard = token_store.TokenShard(pafs.FileSystem.from_uri(folder)[0], row["path"])
        for key in shard.keys[:5]:
            at = shard.positions(np.array([key]))[0]
            assert shard.document(at).astype("<u4").tobytes() == want[key]
        assert (shard.positions(np.array([10 ** 9, -5])) == -1).all()


def test_token_store_takes_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(5, "b"), (None, "a"), (5, "a b"), (None, "x y z"), (5, None)],
                                 "doc_id long, text string")
    for rows, n in ((docs, 5), (no_documents(spark), 0)):
        folder = new_folder(spark, "test-ids")
        shards = token_store.write_token_shards(rows, folder, tokenizer_path("word_bpe_49k.json"), 2)
        got = token_store.read_token_shards(shards, folder).collect()
        assert len(got) == n and len({r["start"] for r in got}) == n
        assert [r["doc_id"] for r in sorted(got, key=lambda r: r["start"])] == [None, None, 5, 5, 5][:n]


def test_perfect_hash_fills_every_slot_and_rejects_others():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 63, 5000):
        keys = np.unique(rng.integers(-1 << 62, 1 << 62, n))
        table = PerfectHash.build(keys)
        assert sorted(table.find(keys)) == list(range(len(keys)))
        assert (table.find(rng.integers(-1 << 62, 1 << 62, 1000)) == -1).all()
