"""Verdicts that list merges change, against full classifications before and after them."""

from __future__ import annotations

from pyspark.sql import functions as F

from chemledger.operators import verdicts as V
from chemledger.plans import classify, ingest, screening
from chemledger.sources.tables import load
from conftest import duck, duck_rows, odd_dir, rows_of, sf_dir

ORDER = ["No information", "Pending", "YES", "NO"]


def difference(old, new):
    return sorted((*k, old.get(k, ORDER[0]), v) for k, v in new.items() if v != old.get(k, ORDER[0]))


def verdicts(spark, folder):
    return {r[:2]: r[2] for r in rows_of(classify.classify_endpoints(spark, folder))}


def test_changes_are_the_difference_of_two_classifications(spark):
    folder = odd_dir()
    merged = ingest.ingest(spark, folder)
    old = {r[:2]: r[2] for r in duck_rows(duck(folder), classify.CLASSIFY_ENDPOINTS_SQL)}
    got = sorted(tuple(r) for r in screening.reclassify_after_ingest(spark, folder).collect())
    assert got == difference(old, verdicts(spark, merged))
    assert all(ORDER.index(a) < ORDER.index(b) for _, _, a, b in got)
    assert screening.reclassify_after_ingest(spark, merged).count() == 0


def test_three_merges_in_a_row(spark):
    folder = sf_dir("sf0.001")
    whole, old, changed = load(spark, folder, "substance_list"), verdicts(spark, folder), 0
    totals = classify.verdict_totals(spark, folder)
    for part in range(3):
        merged = ingest.ingest(spark, folder, substance_list=whole.filter(F.col("ord") % 3 == part))
        changes = screening.changed_verdicts(spark, folder, merged)
        new = verdicts(spark, merged)
        assert sorted(map(tuple, changes.collect())) == difference(old, new)
        added = load(spark, merged, "substance").count() - load(spark, folder, "substance").count()
        totals = V.update_totals(totals, changes, added)
        folder, old, changed = merged, new, changed + changes.count()
    assert rows_of(totals) == rows_of(classify.verdict_totals(spark, folder)) and changed


def test_a_new_name_touches_stored_facts(spark):
    none = lambda schema: spark.createDataFrame([], schema)
    facts = spark.createDataFrame([(1, 7, 3), (2, 8, 3), (3, 9, 4), (None, 7, 3)], "subs_id long, regulation_id long, gen_reg_id long")
    names = spark.createDataFrame([("regulation_names", 7, "new"), ("general_regulation", 4, "new")], "dimension string, id long, name string")
    touched = V.touched_substances(none("id long"), none("subs_id long"), names, facts)
    assert sorted(r[0] for r in touched.collect()) == [1, 3]
