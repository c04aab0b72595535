"""Snapshots of a collection: every row with its id, the vector declarations and the id mark.

Layout at the snapshot path (any Hadoop file system):

* ``rows/``: the rows as Parquet, vector columns carrying ``{dim, metric}`` metadata;
* ``meta/``: one JSON record with the collection name, the declared fields,
  the id high-water mark and the row count.

The mark is stored rather than recomputed, so ids keep increasing after the
highest-id row is deleted and a snapshot is reloaded.  A path is written once:
saving over an existing snapshot fails and changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.sources.collections import VectorField, path_exists, with_vector_metadata
from quiver.sources.versions import Version, publish

META_SCHEMA = (
    "collection string, mark long, row_count long, max_id long, "
    "fields array<struct<name:string,dim:int,metric:string>>"
)


@dataclass
class Snapshot:
    collection: str
    rows: DataFrame
    fields: list[VectorField]
    mark: int
    row_count: int
    version: Version


def save_snapshot(
    df: DataFrame, collection: str, fields: list[VectorField], path: str, *, mark: int | None = None
) -> DataFrame:
    """Write a snapshot of ``df`` at ``path`` (required, must not exist).

    ``mark`` defaults to the highest id saved.  Returns one row: collection,
    row_count, max_id, vector_fields.
    """
    if not path:
        raise ValueError("a snapshot path is required")
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"a snapshot already exists at {path}")
    with_vector_metadata(df, fields).write.mode("errorifexists").parquet(f"{path}/rows")
    stats = spark.read.parquet(f"{path}/rows").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("m")).first()
    max_id = None if stats["m"] is None else int(stats["m"])
    stored_mark = max(x for x in (mark, max_id, 0) if x is not None)
    meta = spark.createDataFrame(
        [(collection, stored_mark, int(stats["n"]), max_id, [(f.name, f.dim, f.metric) for f in fields])],
        META_SCHEMA,
    )
    meta.coalesce(1).write.mode("errorifexists").json(f"{path}/meta")
    return spark.createDataFrame(
        [(collection, int(stats["n"]), max_id, len(fields))],
        "collection string, row_count long, max_id long, vector_fields int",
    )


def load_snapshot(spark: SparkSession, path: str) -> Snapshot:
    """Read a snapshot back: rows (with vector metadata), declarations and the id mark."""
    if not path or not path_exists(spark, f"{path}/meta") or not path_exists(spark, f"{path}/rows"):
        raise FileNotFoundError(f"no snapshot at {path}")
    meta = spark.read.schema(META_SCHEMA).json(f"{path}/meta").first()
    fields = [VectorField(f["name"], int(f["dim"]), f["metric"]) for f in meta["fields"]]
    rows = with_vector_metadata(spark.read.parquet(f"{path}/rows"), fields)
    version = Version((f"{path}/rows",), tuple(rows.columns), int(meta["mark"]))
    return Snapshot(meta["collection"], rows, fields, version.mark, int(meta["row_count"]), version)


def restore_snapshot(spark: SparkSession, path: str, collection: str) -> Snapshot:
    """Load a snapshot and make it the current version of the collection at that folder, id mark included."""
    snapshot = load_snapshot(spark, path)
    publish(spark, snapshot.version, collection)
    return snapshot
