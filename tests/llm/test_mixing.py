import re

import pytest

from chemledger.llm.mixing import apply_mix, mix_sources
from helpers import no_documents, odd_documents, sentence


def shared_targets(sizes, weights, most):
    """Targets by sharing the excess again and again."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not over:
            target |= {s: weight[s] * level for s in open_}
            break
        target |= {s: float(most * sizes[s]) for s in over}
        left -= sum(most * sizes[s] for s in over)
        open_ -= over
    return target


def check(docs, weights):
    rows, sizes = docs.collect(), {}
    words = {r["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in rows}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + words[r["doc_id"]]
    target = shared_targets(sizes, weights, 3)
    got, taken = mix_sources(docs, weights).collect(), {}
    assert len(got) == len(rows)
    for r in got:
        assert (r["size"], r["source_size"]) == (words[r["doc_id"]], sizes[r["source"]])
        assert r["target"] == pytest.approx(target[r["source"]])
        assert 0 <= r["copies"] <= 3 and r["taken"] == r["copies"] * r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_sources(docs, weights).collect()), key=str)
    return target, taken


def test_targets_and_taken_words(spark):
    import random
    rng = random.Random(3)
    rows = [(i, sentence(rng, int(rng.paretovariate(1.1) * 20) % 3000), ["a", "b", "c", "d", None][min(i % 9, 4)])
            for i in range(900)]
    target, taken = check(spark.createDataFrame(rows, "doc_id long, text string, source string"), [5, 2, 1])
    for source, words in target.items():
        assert taken[source] == pytest.approx(words, rel=0.03)  # about a hundred documents a source


def test_odd_documents(spark):
    check(odd_documents(spark), [5, 2, 1])
    assert mix_sources(no_documents(spark), [1]).count() == 0
    empty = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    assert [r["taken"] for r in mix_sources(empty, [1]).collect()] == [0, 0]


def test_applied_mix_repeats_whole_documents(spark):
    docs = odd_documents(spark)
    copies = {r["doc_id"]: r["copies"] for r in mix_sources(docs, [5, 2, 1]).collect() if r["copies"]}
    mixed = apply_mix(docs, [5, 2, 1])
    assert mixed.columns == docs.columns
    assert {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == copies
