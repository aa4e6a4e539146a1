import random
import re

import numpy as np

from chemledger.llm import near_duplicates as nd
from helpers import no_documents, odd_documents, sentence


def brute_force(rows, size, percent=80):
    """Components by comparing every pair of shingle sets."""
    sets, smallest = {}, {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
        smallest[i] = i
    def root(i):
        while smallest[i] != i:
            i = smallest[i]
        return i
    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                smallest[b] = a
    return {(i, len(sets[i]), root(i), root(i) == i) for i in ids}


def changed(rng, text, share):
    return " ".join(f"x{rng.randrange(10 ** 6)}" if rng.random() < share else w for w in text.split())


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 40)  # the large group spreads over several blocks
    rng = random.Random(6)
    bases = [sentence(rng, n) for n in (150, 40, 500)]
    extra = [changed(rng, bases[0], rng.random() * 0.15) for _ in range(150)]
    extra += [changed(rng, b, 0.04) for b in bases for _ in range(12)]
    for size in (2, 5):
        docs = odd_documents(spark, extra)
        want = brute_force([(r["doc_id"], r["text"]) for r in docs.collect()], size)
        got = {tuple(r) for r in nd.near_duplicates(docs, shingle=size).collect()}
        assert got == want
        left = nd.drop_near_duplicates(docs, shingle=size)
        assert left.columns == docs.columns and left.count() == sum(kept for *_, kept in want)


def test_every_pair_within_the_threshold_shares_a_key():
    rng = np.random.default_rng(3)
    for _ in range(300):
        a = rng.integers(0, 256, nd.SYMBOLS).astype(np.uint8)
        b = a.copy()
        b[rng.choice(nd.SYMBOLS, nd.MAX_ERRORS, replace=False)] ^= 1
        assert (nd.error_keys(a[None]) == nd.error_keys(b[None])).any()


def test_links_between_unlike_signatures_are_found(spark):
    for i in range(20_000):  # 80 of 100 words shared; few such pairs have signatures this far apart
        common = [f"c{i}x{j}" for j in range(80)]
        pair = [" ".join(common + [f"{side}{i}x{j}" for j in range(10)]) for side in "ab"]
        a, b = (nd.signature(nd.shingles(text, 1)) for text in pair)
        if (a != b).sum() > nd.MAX_ERRORS:
            break
    assert (a != b).sum() > nd.MAX_ERRORS
    docs = spark.createDataFrame(list(enumerate(pair)), "doc_id long, text string")
    assert {r["component_id"] for r in nd.near_duplicates(docs, 1).collect()} == {0}


def test_texts_that_share_an_id_are_dropped_apart(spark):
    rng = random.Random(9)
    base, other = sentence(rng, 100), sentence(rng, 100)
    rows = [(1, base), (5, base + " end"), (5, other), (7, other + " end"), (None, base), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = nd.drop_near_duplicates(docs)
    assert {tuple(r) for r in left.collect()} == {rows[0], rows[2], rows[4], rows[5]}


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (4, "a b c"), (None, None)], "doc_id long, text string")
    got = sorted(map(tuple, nd.near_duplicates(docs, 2).collect()), key=str)
    assert got == sorted([(None, 2, None, True), (3, 2, 3, True), (4, 2, 3, False), (None, 0, None, True)], key=str)
    assert nd.near_duplicates(no_documents(spark)).count() == 0
