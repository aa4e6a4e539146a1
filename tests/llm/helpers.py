"""Small made-up documents shared by the tests, with the odd rows every operator must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, hash string"


def sentence(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def odd_documents(spark, extra=()):
    """Nulls, empty and long texts, copies, ties, and columns named like the operators' own."""
    rng = random.Random(5)
    base = sentence(rng, 60)
    texts = [base, base, base + " ending", None, None, "", " \n ", "one", "Two words", sentence(rng, 9000),
             base.upper(), "naïve café über\x0bstraße", *[sentence(rng, rng.randrange(1, 90)) for _ in range(40)],
             *extra]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 4}", None, "x", "y", None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
