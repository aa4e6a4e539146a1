"""Readers and sinks: a made-up CSV list export, snapshot publishing and written layouts."""

from __future__ import annotations

import os
import tempfile

from chemledger.plans import datasets
from chemledger.sources import snapshots as S
from chemledger.sources.tables import read_substance_list
from conftest import sf_dir


def test_csv_list_keeps_values_and_order(spark):
    # A made-up spreadsheet export: quoted commas, a multi-line cell, blanks and a curly apostrophe.
    text = ('ord,class_name,preferred_name,cas_number,smiles\n'
            '2,Dyes,"2,4-dinitrotoluene","121-14-2, 606-20-2",\n'
            '1,,"N’,N-dimethyl ""blue""",,C\n'
            '3,,"two\nlines", ,\n')
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "list.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = sorted(tuple(r) for r in read_substance_list(spark, path, fmt="csv").collect())
    assert rows == [(1, None, 'N’,N-dimethyl "blue"', None, "C"),
                    (2, "Dyes", "2,4-dinitrotoluene", "121-14-2, 606-20-2", None),
                    (3, None, "two\nlines", " ", None)]


def test_published_snapshots_are_new_and_complete(spark):
    root = tempfile.mkdtemp(prefix="run-")
    df = spark.range(5)
    a = S.publish(df, root, "t")
    b = S.publish(df, root, "t")
    assert a != b and S.is_published(spark, a) and S.is_published(spark, b)
    assert S.latest_snapshot(spark, root, "t") in (a, b)
    folder = S.publish_inventory({"x": df}, root)
    assert S.is_complete_inventory(spark, folder)


def test_activity_folders_hold_one_endpoint_and_value(spark):
    root = tempfile.mkdtemp(prefix="run-")
    written = datasets.partition_by_activity(spark, sf_dir("sf0.001"), out_root=root)
    base = os.path.join(root, "activity_sets")
    version = os.listdir(base)[0]
    endpoints = sorted(d for d in os.listdir(os.path.join(base, version)) if d.startswith("endpoint="))
    assert endpoints == ["endpoint=cmr", "endpoint=endocrine_disruptor", "endpoint=pbt", "endpoint=vpvb"]
    for e in endpoints:
        values = sorted(d for d in os.listdir(os.path.join(base, version, e)) if d.startswith("activity="))
        assert set(values) <= {"activity=0", "activity=1"}
    assert written.count() == datasets.activity_labels(spark, sf_dir("sf0.001")).count()


def test_csv_list_without_order_column_takes_file_order(spark):
    # Two made-up exports without an order column; order is file name, then row in file.
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write('class_name,preferred_name,cas_number,smiles\nX,"zeta, one",50-00-0,\n,alpha,,\n,"multi\nline",71-43-2,C\n')
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write('class_name,preferred_name,cas_number,smiles\nY,beta,64-17-5,\n')
    rows = [tuple(r) for r in read_substance_list(spark, folder, fmt="csv", order_column=None)
            .orderBy("ord").collect()]
    assert rows == [(1, "X", "zeta, one", "50-00-0", None), (2, None, "alpha", None, None),
                    (3, None, "multi\nline", "71-43-2", "C"), (4, "Y", "beta", "64-17-5", None)]


def test_inventory_snapshot_is_new_and_repeatable(spark):
    from chemledger.plans import ingest
    from conftest import rows_of
    root = tempfile.mkdtemp(prefix="run-")
    folder = sf_dir("sf0.001")
    before = os.path.getmtime(os.path.join(folder, "substance.parquet"))
    a = ingest.write_inventory(spark, folder, out_root=root)
    b = ingest.write_inventory(spark, folder, out_root=root)
    assert rows_of(a) == rows_of(b)
    assert a.select("id").distinct().count() == a.count()
    assert len(os.listdir(os.path.join(root, "substance"))) == 2
    assert os.path.getmtime(os.path.join(folder, "substance.parquet")) == before
