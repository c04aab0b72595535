"""Collection-level operations: register, scan, project and report the id mark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiver.sources.collections import (
    CollectionNotRegistered,
    VectorField,
    declared_fields,
    path_exists,
    with_vector_metadata,
)


def register_collection(
    spark: SparkSession, catalog: DataFrame, collection: str, path: str, schema: T.StructType
) -> DataFrame:
    """Declare a collection and create its table, empty, if ``path`` holds none.

    Every declared vector field must be a column of ``schema``.  The vector
    columns carry ``{dim, metric}`` metadata, which Parquet keeps.  An existing
    table is left untouched, so registering twice changes nothing.  Returns the
    declarations (collection, field, dim, metric).
    """
    fields = declared_fields(catalog, collection)
    names = {f.name for f in schema.fields}
    for f in fields:
        if f.name not in names:
            raise ValueError(f"declared vector field {f.name} is not a column of {collection}")
    if not path_exists(spark, path):
        empty = with_vector_metadata(spark.createDataFrame([], schema), fields)
        empty.write.mode("errorifexists").parquet(path)
    rows = [(collection, f.name, f.dim, f.metric) for f in fields]
    return spark.createDataFrame(rows, "collection string, field string, dim int, metric string")


def open_collection(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a registered collection; an absent table is an error naming the collection."""
    if not path_exists(spark, path):
        raise CollectionNotRegistered(f"Collection {name} not registered")
    return spark.read.parquet(path)


def scan(df: DataFrame, vector_fields: list[VectorField] | list[str], *, with_vectors: bool = False) -> DataFrame:
    """Every record.  Vectors come back null unless asked for.

    The null vectors are typed literals, so the Parquet scan does not read the
    vector columns at all.
    """
    if with_vectors:
        return df
    vec = {f.name if isinstance(f, VectorField) else f for f in vector_fields}
    return df.select(
        *[F.lit(None).cast(df.schema[c].dataType).alias(c) if c in vec else F.col(c) for c in df.columns]
    )


def project_metadata(df: DataFrame, vector_fields: list[VectorField] | list[str]) -> DataFrame:
    """Id and non-vector fields only; the vector columns are dropped, not nulled."""
    vec = [f.name if isinstance(f, VectorField) else f for f in vector_fields]
    return df.drop(*vec)


def high_water_mark(df: DataFrame, collection: str, *, id_col: str = "id") -> DataFrame:
    """One row: collection, max_id (null when empty), row_count."""
    return df.agg(F.max(id_col).cast("long").alias("max_id"), F.count(F.lit(1)).alias("row_count")).select(
        F.lit(collection).alias("collection"), "max_id", "row_count"
    )
