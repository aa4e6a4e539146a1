import random
import re
from collections import Counter

from chemledger.llm import repeated_passages as rp
from helpers import no_documents, odd_documents, sentence


def brute_force(rows, window):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    times = Counter(tuple(w[p:p + window]) for _, w in split for p in range(len(w) - window + 1))
    out = []
    for i, words in split:
        gone = {q for p in range(len(words) - window + 1) if times[tuple(words[p:p + window])] > 1
                for q in range(p, p + window)}
        out.append((i, len(words), len(gone), " ".join(w for q, w in enumerate(words) if q not in gone)))
    return sorted(out)


def test_matches_counting_every_window(spark, monkeypatch):
    rng = random.Random(11)
    shared, few = sentence(rng, 60, 10 ** 6), sentence(rng, 30, 3)
    extra = [f"{sentence(rng, rng.randrange(30))} {shared[:rng.randrange(50, 400)]} {sentence(rng, 9)}" for _ in range(40)]
    extra += ["la " * 70, "la " * 45 + "x " * 5, "a b " * 40, few * 3, f"{few}\n{few} end", shared + " " + shared]
    docs = odd_documents(spark, extra)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    for characters in (4000, 8_000_000):  # many shards, and one
        monkeypatch.setattr(rp, "SHARD_CHARACTERS", characters)
        for window in (1, 5, 35):
            assert sorted(map(tuple, rp.remove_repeats(docs, window).collect())) == brute_force(rows, window)


def test_empty_table(spark):
    assert rp.remove_repeats(no_documents(spark)).count() == 0
