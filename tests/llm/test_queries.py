"""The digest columns of the queries, recomputed from the tables by plain loops."""

from hashlib import sha256

from chemledger.llm import queries
from conftest import sf_dir
from test_alignment import brute_force
from test_phrase_index import exact, words


def table(spark, name):
    return [tuple(r[:2]) for r in spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet").collect()]


def test_align_tokens(spark):
    want = {(i, *row[:-1], row[-1] and sha256(row[-1].encode()).hexdigest())
            for i, row in brute_force([d for d in table(spark, "documents") if len(d[1] or "") < 4000]).items()}
    got = {tuple(r) for r in queries.align_tokens(spark, sf_dir("sf0.001")).collect()}
    drop = lambda rows: {(*r[:5], r[7]) for r in rows}  # counts are over the whole table
    assert len(got) == len(table(spark, "documents")) and drop(want) <= drop(got)


def test_find_benchmark_passages(spark):
    items = [(str(i), words(t)) for i, t in table(spark, "benchmark")]
    want = set()
    for i, text in table(spark, "documents"):
        doc = words(text)
        runs = {tuple(doc[p:p + n]) for n in {min(10, len(w)) for _, w in items} for p in range(len(doc) - n + 1)}
        found = [(k, exact(doc, w, 10)) for k, w in items
                 if any(tuple(w[p:p + 10]) in runs for p in range(max(1, len(w) - 9)))]
        hit = {q for _, spans in found for s, e in spans for q in range(s, e)}
        digest = sha256(",".join(sorted(k for k, _ in found)).encode()).hexdigest()
        want.add((i, len(doc), len(hit), len(found), digest, bool(hit)))
    got = {tuple(r) for r in queries.find_benchmark_passages(spark, sf_dir("sf0.001")).collect()}
    assert got == want and any(r[5] for r in want)
