import random
import re

import pytest

from chemledger.llm import phrase_index as pi
from helpers import no_documents, odd_documents, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def exact(doc, item, size):
    """First words of the item's windows in the document."""
    runs = {tuple(item[p:p + size]) for p in range(max(1, len(item) - size + 1))} if item else set()
    return [(p, p + len(r)) for r in runs for p in range(len(doc) - len(r) + 1) if tuple(doc[p:p + len(r)]) == r]


def near(doc, item, within):
    """From each word on, the shortest stretch with all words of the item; none that starts early."""
    for p in range(len(doc) if item else 0):
        for q in range(p + 1, min(len(doc), p + within) + 1):
            if set(item) <= set(doc[p:q]):
                if not set(item) <= set(doc[p + 1:q]):
                    yield p, q
                break


@pytest.fixture()
def corpus(spark):
    rng = random.Random(8)
    items = [sentence(rng, n, 9) for n in (1, 2, 4, 6, 12, 30)] + [sentence(rng, 40) for _ in range(6)]
    items += ["Same same SAME same-same", "", None, "w1", items[7], "straße, naïve!"]
    extra = [f"{sentence(rng, 9)} {i[5:150].upper()}. {sentence(rng, 20, 9)}" for i in items if i] + ["same " * 60]
    items = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)], "item_id long, text string, term string")
    return odd_documents(spark, extra), items


@pytest.mark.parametrize("search, truth", [(pi.exact_phrases(5), lambda d, i: exact(d, i, 5)),
                                           (pi.words_near(8), lambda d, i: near(d, i, 8))])
def test_matches_brute_force(corpus, tmp_path, monkeypatch, search, truth):
    docs, items = corpus
    want = {}
    for d in docs.collect():
        doc = words(d["text"])
        hits = {(i["item_id"], q) for i in items.collect() for s, e in truth(doc, words(i["text"])) for q in range(s, e)}
        want[d["doc_id"]] = len(doc), hits
    for characters in (3000, 8_000_000):  # many segments and blocks, and one
        monkeypatch.setattr(pi, "SEGMENT_CHARACTERS", characters)
        monkeypatch.setattr(pi, "BLOCK_CHARACTERS", characters)
        found = pi.find(pi.write_index(docs, str(tmp_path / f"index-{characters}")), items, search)
        rows = found.select("*", pi.covered(found["matches"]).alias("covered")).collect()
        got = {r["doc_id"]: (r["n_words"], {(m["item_id"], q) for m in r["matches"] for q in range(m["start"], m["end"])})
               for r in rows}
        assert got == want and len(rows) == len(want)
        assert all(r["covered"] == len({q for _, q in want[r["doc_id"]][1]}) for r in rows)
    assert sum(len(h) for _, h in want.values()) > 300


def test_empty_tables(spark, corpus):
    docs, items = corpus
    assert pi.find_benchmark(no_documents(spark), items).count() == 0
    assert pi.find_benchmark(docs, items.limit(0)).filter("size(matches) > 0").count() == 0
