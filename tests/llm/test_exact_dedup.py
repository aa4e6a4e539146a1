import hashlib

from pyspark.sql import functions as F

from chemledger.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from helpers import no_documents, odd_documents


def expected(rows, choose):
    groups = {}
    for r in rows:
        groups.setdefault(r["text"] or "", []).append(r["doc_id"])
    return {(i, choose(ids), len(ids), i == choose(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}


def test_groups_match_a_dictionary_of_texts(spark):
    docs = odd_documents(spark)
    for keep, choose in (("smallest", min), ("largest", max)):
        assert {tuple(r) for r in exact_duplicates(docs, keep=keep).collect()} == expected(docs.collect(), choose)
    assert exact_duplicates(no_documents(spark)).count() == 0


def test_colliding_hashes_do_not_merge_texts(spark):
    docs = odd_documents(spark)
    weak = exact_duplicates(docs, hasher=lambda text: F.substring(F.unhex(F.md5(text)), 1, 0))
    assert {tuple(r) for r in weak.collect()} == expected(docs.collect(), min)


def test_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (4, "a"), (None, "b"), (9, "c"), (9, "c")], "doc_id long, text string")
    got = sorted(map(tuple, exact_duplicates(docs).drop("text_sha256").collect()), key=str)
    assert got == sorted([(None, 4, 2, False), (4, 4, 2, True), (None, None, 1, True), (9, 9, 2, True),
                          (9, 9, 2, True)], key=str)


def test_dropping_leaves_one_document_of_each_text(spark):
    docs = odd_documents(spark)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({e[1] for e in expected(docs.collect(), min)})


def test_a_repeated_row_stays_once(spark):
    rows = [(9, "c", "x"), (9, "c", "x"), (None, "d", "y"), (None, "d", "y"), (None, None, "z"), (3, "", "z"), (3, None, "z"),
            (7, "c", "x"), (7, "e", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    want = [(None, "d", "y"), (3, "", "z"), (7, "c", "x"), (7, "e", "x")]
    assert sorted(map(tuple, drop_exact_duplicates(docs).collect()), key=str) == sorted(want, key=str)
    assert (9, "c", "x") in set(map(tuple, drop_exact_duplicates(docs, keep="largest").collect()))
