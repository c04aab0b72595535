"""A training corpus from raw documents: five stages, each on all that the one before kept.

Every stage takes (spark, documents, tables folder) and returns a table, which is
written as Parquet and read again for the next stage.  All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quiver.llm import decontamination, exactcopies, language, nearcopies, wordpieces
from quiver.llm.texts import stored
from quiver.sources.collections import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents without letters and those that no learnt language fits in any part."""
    return language.drop_unknown_languages(docs, language.fit_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of those whose texts are equal but for white space."""
    return exactcopies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return nearcopies.drop_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that repeat ten words in a row of a benchmark item, or a whole shorter item."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of each document, with an end id, and the text that they decode to."""
    return wordpieces.encode_texts(docs, wordpieces.model_path()).select("row.doc_id", "ids", "decoded")


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("word pieces", encode_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
