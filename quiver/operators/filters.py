"""Metadata predicates, id lookups and plain limits.

Predicates are ordinary Spark ``Column`` expressions, so Catalyst pushes them
into the Parquet scan and any nesting of a conjunction means the same thing.

Comparison rules (the collection's query semantics):

* ``eq(field, None)`` matches exactly the null values; any other equality is
  exact (case, spaces and Unicode form count) and never matches a null;
* range tests never match a null;
* NaN follows Spark: it equals itself and sorts above every number, so it
  passes ``>``/``>=`` and fails ``<``/``<=`` against any number.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def eq(field: str, value) -> Column:
    if value is None:
        return F.col(field).isNull()
    return F.col(field) == F.lit(value)


def gt(field: str, value) -> Column:
    return F.col(field) > F.lit(value)


def gte(field: str, value) -> Column:
    return F.col(field) >= F.lit(value)


def lt(field: str, value) -> Column:
    return F.col(field) < F.lit(value)


def lte(field: str, value) -> Column:
    return F.col(field) <= F.lit(value)


def all_of(*predicates: Column | Iterable[Column]) -> Column:
    """Conjunction of any number of predicates, nested lists flattened; none means true."""
    flat: list[Column] = []
    for p in predicates:
        if isinstance(p, Column):
            flat.append(p)
        else:
            flat.append(all_of(*p))
    if not flat:
        return F.lit(True)
    return reduce(lambda a, b: a & b, flat)


def where_all(df: DataFrame, *predicates: Column) -> DataFrame:
    """Apply a conjunction; a null result counts as false (and stays pushable to the scan)."""
    return df.where(all_of(*predicates))


def limit_by_id(df: DataFrame, n: int, *predicates: Column, id_col: str = "id") -> DataFrame:
    """The first ``n`` matching rows in id order, with ``rank`` from 1.

    ``n`` = 0 gives no rows; a negative ``n`` is an error.  Spark plans this as a
    per-task top-n followed by one small merge (TakeOrderedAndProject).
    """
    if n < 0:
        raise ValueError(f"limit must not be negative, got {n}")
    top = where_all(df, *predicates).orderBy(F.col(id_col)).limit(n)
    # The limited result is one partition of at most n rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(id_col))))


def get_by_ids(df: DataFrame, ids: DataFrame | list, *, id_col: str = "id", ids_col: str | None = None) -> DataFrame:
    """Rows whose id is requested; missing ids are skipped and repeats give one row.

    ``ids`` is a list (pushed into the scan as ``IN``) or a DataFrame of ids
    (a left-semi join, which never duplicates rows of ``df``).
    """
    if isinstance(ids, list):
        wanted = [i for i in ids if i is not None]
        return df.where(F.col(id_col).isin(wanted)) if wanted else df.limit(0)
    c = ids_col or id_col
    keys = ids.select(F.col(c).alias(id_col)).where(F.col(id_col).isNotNull())
    return df.join(keys, on=id_col, how="left_semi")


class RecordNotFound(LookupError):
    pass


class MultipleRecordsFound(LookupError):
    pass


def get_by_id(df: DataFrame, id_value, *, id_col: str = "id") -> DataFrame:
    """Exactly one row with this id, or an error naming the id.

    At most two matching rows are fetched to decide; the check is one small job.
    """
    matches = df.where(F.col(id_col) == F.lit(id_value))
    n = matches.limit(2).count()
    if n == 0:
        raise RecordNotFound(f"No record found with id {id_value}")
    if n > 1:
        raise MultipleRecordsFound(f"Multiple records found with id {id_value}")
    return matches
