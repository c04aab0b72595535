"""Writes to a collection: validate, insert, delete.

Tables are plain Parquet.  A version of a collection is a list of locations
read together (``quiver.sources.versions``): appends add a location holding only the new rows (the existing
files are never copied or rewritten), while deletes write the survivors to a
new location (plain Parquet has no in-place delete).  The location being read
is never overwritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiver.functions import vectors as V
from quiver.operators.ranking import dense_row_number
from quiver.sources.collections import VectorField, path_exists, with_vector_metadata
from quiver.sources.versions import Version


class MissingIdsError(LookupError):
    """A strict delete named ids that are not in the collection; nothing was deleted."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


# ---------------------------------------------------------------------------
# Validation


def length_violations(df: DataFrame, fields: list[VectorField], *, key: list[str] | None = None) -> DataFrame:
    """One row per (row, vector field) whose non-null vector has the wrong length.

    Columns: the key columns (default ``id``), field, expected, actual, message
    (``Expected vector of length {expected}, got {actual}``).  Zeros and NaN do
    not fail this check; a null vector passes; an empty list has length 0.
    """
    key = key or ["id"]
    parts = []
    for f in fields:
        n = F.size(F.col(f.name))
        parts.append(
            df.where(F.col(f.name).isNotNull() & (n != f.dim)).select(
                *key,
                F.lit(f.name).alias("field"),
                F.lit(f.dim).alias("expected"),
                n.alias("actual"),
                V.length_message(f.dim, n).alias("message"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def first_violation(df: DataFrame, fields: list[VectorField]) -> Column:
    """Per row, the message of the first declared field with a wrong-length vector, else null."""
    msg = None
    for f in fields:
        n = F.size(F.col(f.name))
        bad = F.col(f.name).isNotNull() & (n != f.dim)
        msg = F.when(bad, V.length_message(f.dim, n)) if msg is None else msg.when(bad, V.length_message(f.dim, n))
    return msg if msg is not None else F.lit(None).cast("string")


def require_valid_lengths(df: DataFrame, fields: list[VectorField]) -> DataFrame:
    """``df`` unchanged when every non-null vector has its declared length, else an error.

    The check stops at the first violating row it finds (a limited scan), so a
    failing write fails before anything is written.
    """
    bad = length_violations(df, fields).select("message").limit(1).collect()
    if bad:
        raise ValueError(bad[0]["message"])
    return df


# ---------------------------------------------------------------------------
# Deletes


def delete_ids(df: DataFrame, ids: DataFrame, ids_col: str, *, id_col: str = "id") -> DataFrame:
    """Rows of ``df`` whose id is not named by a non-null ``ids_col``; by id only.

    A left-anti join: requested ids that match nothing, repeats and nulls have no
    effect, and a row equal in value to a deleted one but with another id stays.
    """
    keys = ids.select(F.col(ids_col).alias(id_col)).where(F.col(id_col).isNotNull())
    return df.join(keys, on=id_col, how="left_anti")


def missing_ids(df: DataFrame, requests: DataFrame, *, id_col: str = "id") -> DataFrame:
    """Requested product ids with no matching row: (product_id, requests, first_request_id)."""
    named = requests.where(F.col("product_id").isNotNull())
    absent = named.join(df.select(F.col(id_col).alias("product_id")), on="product_id", how="left_anti")
    return absent.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("requests"), F.min("request_id").alias("first_request_id")
    )


def delete_records(
    df: DataFrame, *, ids: DataFrame | None = None, records: DataFrame | None = None, id_col: str = "id"
) -> DataFrame:
    """Delete by a table of ids or by the records a query returned (their ids), not both."""
    if (ids is None) == (records is None):
        raise ValueError("give exactly one of ids or records to delete")
    keys = ids if ids is not None else records.select(id_col)
    return delete_ids(df, keys, id_col, id_col=id_col)


def write_version(df: DataFrame, path: str, fields: list[VectorField] | None = None) -> DataFrame:
    """Write ``df`` to a new location (which must not exist) and read it back."""
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"{path} already exists; a new version needs a new location")
    out = with_vector_metadata(df, fields) if fields else df
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Inserts


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse repeated deliveries: rows equal in ``keys`` are copies, keep one."""
    return df.dropDuplicates(keys)


def split_quarantine(df: DataFrame, fields: list[VectorField]) -> tuple[DataFrame, DataFrame]:
    """(records to insert, quarantined records with a ``message``) by the length check."""
    tagged = df.withColumn("_violation", first_violation(df, fields))
    good = tagged.where(F.col("_violation").isNull()).drop("_violation")
    bad = tagged.where(F.col("_violation").isNotNull()).withColumnRenamed("_violation", "message")
    return good, bad


def next_id_base(df: DataFrame, *, id_col: str = "id") -> int:
    """The highest id (0 for an empty table)."""
    m = df.agg(F.max(id_col)).first()[0]
    return int(m) if m is not None else 0


def number_after(df: DataFrame, mark: int, order: list[str], *, id_col: str = "id") -> DataFrame:
    """Give rows ids mark+1 .. mark+n without gaps, in ``order`` (a total order)."""
    return dense_row_number(df, [F.col(c).asc_nulls_first() for c in order], id_col, start=mark + 1)


@dataclass
class InsertResult:
    inserted: DataFrame  # the new rows with their ids and insert keys
    quarantine: DataFrame
    version: Version | None = None


def insert_sequential(
    records: DataFrame,
    fields: list[VectorField],
    target_columns: list[str],
    out_path: str,
    *,
    base: Version,
    keys: tuple[str, ...] = ("batch_id", "seq"),
    order: tuple[str, ...] = ("received_at", "batch_id", "seq"),
) -> InsertResult:
    """Validate, collapse repeats, number after the id mark of ``base`` and write the new rows.

    Returns the written rows with the insert keys, the quarantined records and
    the version that holds the rows of ``base`` and the new ones.
    """
    unique = one_per_key(records, list(keys))
    good, bad = split_quarantine(unique, fields)
    version, numbers = append_numbered(good, fields, target_columns, out_path, base=base, order=list(order), keys=list(keys))
    written = records.sparkSession.read.parquet(out_path)
    return InsertResult(written.join(numbers, "id"), bad.select(*keys, "message"), version)


def append_numbered(
    rows: DataFrame, fields: list[VectorField], target_columns: list[str], out_path: str, *, base: Version, order: list[str], keys: list[str]
) -> tuple[Version, DataFrame]:
    """Append ``rows`` to ``base`` with ids after its mark, without gaps, in ``order`` (a total order).

    Only the new rows are written: their target columns to ``out_path``, and the
    map from ``keys`` to the new ids to ``{out_path}-keys``.  Returns the version
    that holds old and new rows, and the map.
    """
    mark = base.id_mark(rows.sparkSession)
    numbered = number_after(rows, mark, order)
    write_version(numbered.select("id", *[c for c in target_columns if c != "id"]), out_path, fields)
    numbers = write_version(numbered.select(*keys, "id"), f"{out_path}-keys")
    return base.appended(out_path, mark=mark + numbers.count()), numbers


def insert_uuid(
    records: DataFrame,
    fields: list[VectorField],
    target_columns: list[str],
    out_path: str,
    *,
    existing_ids: DataFrame | None = None,
    keys: tuple[str, ...] = ("batch_id", "seq"),
) -> InsertResult:
    """Validate, collapse repeats and write the new rows under fresh random UUID ids.

    The ids come from Spark's ``uuid()`` (version 4, lower-case canonical text)
    and are fixed by the write: the returned rows are read back from storage.
    A clash with an id already in the target table is an error.
    """
    unique = one_per_key(records, list(keys))
    good, bad = split_quarantine(unique, fields)
    cols = [c for c in target_columns if c != "id"]
    staged = good.select(F.expr("uuid()").alias("id"), *cols, *keys)
    written = write_version(staged, out_path, fields)
    if existing_ids is not None:
        clash = written.join(existing_ids.select("id"), "id", "left_semi").limit(1).count()
        if clash:
            raise RuntimeError("a generated id already exists in the target table")
    return InsertResult(written, bad.select(*keys, "message"))
