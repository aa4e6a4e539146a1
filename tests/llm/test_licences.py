import random

from chemledger.llm.licences import NOTICES, find_licences
from helpers import no_documents, odd_documents, sentence


def test_every_notice_is_found_anywhere_in_a_text(spark):
    rng = random.Random(8)
    rows, want = [], set()
    for i in range(120):
        name, notice = NOTICES[i % len(NOTICES)]
        notice = notice.upper() if i % 3 else notice.replace(" ", "\n")
        rows.append((i, f"{sentence(rng, i % 50)} {notice} {sentence(rng, rng.randrange(60))}"))
        want.add((i, name))
    found = {(r["doc_id"], r["licence"]): r["containment"] for r in
             find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == want and set(found.values()) == {1}


def test_versions_and_neighbouring_notices(spark):
    gpl = "This work is licensed under the GNU General Public License, version"
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public License, v."
    texts = [f"{gpl} 3. {gpl} 2.", f"{gpl} 2.", f"{gpl} 1.", f"{mpl} 1.1.", f"{gpl} 3. 2 files.",
             f"Released under the MIT License. {mpl} 2.0. Licensed under CC BY 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(tuple(r)[:2] for r in find_licences(docs).collect()) == [
        (0, "GPL-2.0"), (0, "GPL-3.0"), (1, "GPL-2.0"), (4, "GPL-3.0"), (5, "CC-BY-4.0"), (5, "MIT"), (5, "MPL-2.0")]


def test_parts_and_odd_documents(spark):
    texts = ["Released under the", "a license is a license", "license " * 5000,
             "This work is licensed under the GNU General Public License, whatever"]
    docs = odd_documents(spark, texts)
    got = [tuple(r)[1:3] for r in find_licences(docs).collect()]
    assert sorted(got) == []
    assert find_licences(no_documents(spark)).count() == 0


def test_short_notices_and_file_headers(spark):
    header = ("This {} is free software; you can redistribute it and/or modify it\n# under the terms of the GNU {} as "
              "published by\n# the Free Software Foundation; either version {} of the License, or (at your option) any "
              "later version.")
    texts = ["All rights reserved.", "(c) Nobody.\nALL RIGHTS RESERVED", "all rights are reserved",
             header.format("program", "General Public License", "2"),
             header.format("program", "General Public License", "3"),
             header.format("library", "Lesser General Public License", "2.1"),
             header.format("program", "Affero General Public License", "3"),
             "Creative Commons CC0 1.0 Universal", "Licensed under CC BY-SA 4.0. All rights reserved."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    reserved = "LicenseRef-All-Rights-Reserved"
    assert sorted(tuple(r)[:2] for r in find_licences(docs).collect()) == [
        (0, reserved), (1, reserved), (3, "GPL-2.0"), (4, "GPL-3.0"), (5, "LGPL-2.1"), (6, "AGPL-3.0"),
        (7, "CC0-1.0"), (8, "CC-BY-SA-4.0"), (8, reserved)]
