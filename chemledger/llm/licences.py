"""Find licence notices in texts by MinHash bands and exact shingle containment.

Texts are cut into overlapping windows a third longer than a notice, so that one window holds
every occurrence whole. Windows whose MinHash agrees with a notice's in at least one of
``BANDS`` bands are its candidates: a window that holds four fifths of a notice shares about
a third of all shingles with it, and 24 bands of one hash then miss it once in 17,000 times.
Candidates are confirmed on the shingles themselves. A notice of fewer than ``SHINGLE`` words
is one shingle.

Notices of two versions of a licence share most shingles, so both can be confirmed on one
passage. A notice therefore counts only with its numbers, and only where no other notice is
held in larger part.

A notice has a witness, a word found in so many of its shingles that no text can hold four
fifths of them without it. Only texts with a witness are cut into windows.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemledger.llm.staging import stage

SHINGLE, BANDS, CONTAINED = 5, 24, 0.8

_GNU_HEADER = ("under the terms of the GNU {} as published by the Free Software Foundation, "
               "either version {} of the License")

# Short public notices by SPDX licence name.
NOTICES = [
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", _GNU_HEADER.format("General Public License", "3")),
    ("GPL-2.0", _GNU_HEADER.format("General Public License", "2")),
    ("GPL-2.0", "under the terms of the GNU General Public License version 2 as published by the Free Software "
                "Foundation"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General Public License", "3")),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-2.0", _GNU_HEADER.format("Library General Public License", "2")),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", _GNU_HEADER.format("Affero General Public License", "3")),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def _words_of(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def _runs(words: list[str]) -> list[list[str]]:
    """The shingles of a notice, in order."""
    size = min(SHINGLE, len(words))
    return [words[i:i + size] for i in range(len(words) - size + 1)]


def witness(words: list[str]) -> str:
    """The longest word that at least 1 - CONTAINED of a notice's shingles, and one more, hold."""
    shingles = set(map(tuple, _runs(words)))
    held = Counter(w for s in shingles for w in set(s))
    return max((w for w, n in held.items() if n > (1 - CONTAINED) * len(shingles) + 1e-9), key=lambda w: (len(w), w))


def numbered(words: list[str]) -> list[list[list[str]]]:
    """For each number of a notice, such as ``2 0``, the shingles that hold the whole of it."""
    numbers = [m.span() for m in re.finditer("1+", "".join("01"[w.isdigit()] for w in words))]
    return [[run for i, run in enumerate(_runs(words)) if i <= a and b <= i + len(run)] for a, b in numbers]


def _shingles(words: Column, n: Column) -> Column:
    """64-bit hashes of the runs of words as long as the shingles of a notice of ``n`` words, in order."""
    size = F.least(n, F.lit(SHINGLE))
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))


def _smallest(shingles: Column, seed: int) -> Column:
    return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(seed))))


def _minhash(shingles: Column) -> Column:
    return F.array(*[_smallest(shingles, seed) for seed in range(BANDS)])


def _best_of_each_passage(matches: DataFrame) -> DataFrame:
    """Matches without those that other notices beat on most of their shingles."""
    match = ["doc_id", "text", "notice", "first_word"]
    shingles = (matches.dropDuplicates(match)
                .select(*match, "licence", "containment", "wanted", F.posexplode("held").alias("at", "shingle"))
                .filter(F.array_contains("wanted", F.col("shingle"))))
    place = Window.partitionBy("doc_id", "text", F.col("first_word") + F.col("at"))
    unbeaten = F.when(F.col("containment") == F.col("most"), F.col("shingle"))
    return (shingles.withColumn("most", F.max("containment").over(place))
            .groupBy(*match, "licence", "containment")
            .agg(F.size(F.collect_set(unbeaten)).alias("own"), F.size(F.collect_set("shingle")).alias("all"))
            .filter(2 * F.col("own") > F.col("all")))


def find_licences(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per document and licence found: ``doc_id, licence, containment, first_word``.

    ``containment`` is the largest share of a notice's shingles inside one window, at
    least 0.8, and ``first_word`` the window's position. A passage that fits several notices
    counts for the one it holds most of. Case, punctuation and line ends don't count. A null text
    holds none; repeated rows with one id are one document; other columns are ignored.
    """
    spark = docs.sparkSession
    parts = [(name, i, _words_of(text)) for i, (name, text) in enumerate(notices)]
    table = spark.createDataFrame(
        [(name, i, words, len(words), numbered(words)) for name, i, words in parts],
        "licence string, notice int, words array<string>, n int, numbers array<array<array<string>>>")
    table = (table.withColumn("wanted", F.array_distinct(_shingles(F.col("words"), F.col("n"))))
             .withColumn("numbers", F.transform("numbers", lambda held: F.transform(held, lambda s: F.xxhash64(s))))
             .withColumn("mins", _minhash(F.col("wanted"))))
    bands = table.select("licence", "notice", "n", "wanted", "numbers", F.posexplode("mins").alias("band", "value"))

    witness_of = [(len(words), witness(words)) for _, _, words in parts]
    witnesses = sorted({w for _, w in witness_of})
    text = F.lower(F.col("text"))
    words = F.filter(F.split(text, "[^a-z0-9]+"), lambda w: w != "")
    cut = docs.filter(text.rlike("|".join(witnesses))).select("doc_id", F.xxhash64("text").alias("text"), words.alias("words"))
    # Few texts are left, and each notice length reads them again.
    cut = stage(cut.filter(F.arrays_overlap("words", F.array(*map(F.lit, witnesses)))), "witnessed")

    def windows_of(n: int) -> DataFrame:
        """Windows for notices of n words, of those that hold their witness; no other can hold one."""
        width, step = n + -(-n // 3), max(1, n // 3)
        starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(step))
        witness_at = F.array(*[F.lit(w) for w in sorted({w for length, w in witness_of if length == n})])
        held = F.transform(
            F.filter(starts, lambda i: F.arrays_overlap(F.slice("words", i + 1, F.lit(width)), witness_at)),
            lambda i: F.struct(i.alias("first_word"), F.slice("words", i + 1, F.lit(width)).alias("window")))
        return cut.select("doc_id", "text", F.explode(held).alias("at")).select(
            "doc_id", "text", F.lit(n).alias("n"), "at.first_word", "at.window")

    lengths = sorted({len(words) for _, _, words in parts})
    windows = (reduce(DataFrame.unionByName, map(windows_of, lengths))
               .filter(F.size("window") >= F.least("n", F.lit(SHINGLE)))
               .select("doc_id", "text", "n", "first_word", _shingles(F.col("window"), F.col("n")).alias("held")))
    candidates = (windows.select("doc_id", "text", "n", "first_word", "held",
                                 F.posexplode(_minhash(F.col("held"))).alias("band", "value"))
                  .join(F.broadcast(bands), ["n", "band", "value"]))  # as many rows as notices times bands
    share = F.size(F.array_intersect("wanted", "held")) / F.size("wanted")
    with_numbers = F.forall("numbers", lambda shingles: F.arrays_overlap(shingles, "held"))
    matches = candidates.withColumn("containment", share).filter((F.col("containment") >= CONTAINED) & with_numbers)
    best = F.max(F.struct("containment", (-F.col("first_word")).alias("at")))
    return (_best_of_each_passage(matches).groupBy("doc_id", "licence").agg(best.alias("best"))
            .select("doc_id", "licence", "best.containment", (-F.col("best.at")).alias("first_word")))
