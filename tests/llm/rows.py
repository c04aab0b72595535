"""Small tables of made-up documents for the tests."""

from __future__ import annotations

import random

# Names that the operators use for columns of their own.
EXTRA = "row string, word string, score double, ids string, run string, fingerprint string, component string"

FILLER = "the cat sat on a mat and saw many birds fly over old green hills near our small town".split()


def documents(spark, texts, first=0):
    """documents (doc_id, text) with more columns, whose names clash and which hold nulls."""
    rows = [(first + i, text, *[None] * 7) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id bigint, text string, {EXTRA}").repartition(3)


def prose(n, seed=0):
    return " ".join(random.Random(seed).choices(FILLER, k=n))


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


ODD = [None, "", " \t\n", "é", "日本語 テキスト", "x" * 200_000, prose(30_000, 1), "a\x00b", "MIT License", "MIT License"]
