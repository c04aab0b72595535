"""Nearest-neighbour search for one query vector.

The whole search is one declarative plan: filter (pushed into the scan), a
distance column built from plain arithmetic (whole-stage codegen), then a
per-task top-k with one small final merge (``TakeOrderedAndProject``).  Only
``k`` rows per task ever leave a task.

Ranking is by distance ascending, unusable vectors (null distance) last, then
by id, so ties are deterministic.  Without ``k`` every row is ranked, using a
distributed dense numbering instead of a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiver.functions import vectors as V
from quiver.operators.ranking import dense_row_number
from quiver.sources.collections import VectorField, field_from_metadata


def resolve_field(df: DataFrame, field: str | VectorField) -> VectorField:
    """A field's declaration, given directly or read from the column metadata."""
    if isinstance(field, VectorField):
        return field
    if field not in df.columns:
        raise ValueError(f"field {field!r} is not a column of the collection")
    got = field_from_metadata(df, field)
    if got is None:
        raise ValueError(f"field {field!r} is not a declared vector field")
    return got


def check_query(q: Sequence[float] | None, field: VectorField) -> list[float]:
    if q is None:
        raise ValueError("query vector is null")
    if len(q) != field.dim:
        raise ValueError(f"Expected vector of length {field.dim}, got {len(q)}")
    if not V.python_vector_ok(q, field.dim, nonzero=field.metric == "cosine"):
        what = "finite elements and a non-zero norm" if field.metric == "cosine" else "finite elements"
        raise ValueError(f"query vector for {field.name} must have {what}")
    return [float(x) for x in q]


def with_distance(
    df: DataFrame, field: VectorField, q: Sequence[float], *, name: str = "distance", squared: bool = False
) -> DataFrame:
    """Add the distance of every row's vector to ``q`` under the field's metric."""
    q = check_query(q, field)
    return V.with_distance_column(df, field.name, q, field.dim, field.metric, name, squared=squared)


def order_by_distance(id_col: str = "id") -> list[Column]:
    return [F.asc_nulls_last("distance"), F.asc(id_col)]


def knn(
    df: DataFrame,
    field: str | VectorField,
    q: Sequence[float],
    k: int | None,
    *predicates: Column,
    id_col: str = "id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """The ``k`` rows nearest ``q`` after applying ``predicates`` (pre-filter).

    Returns (rank, id, distance, *keep).  ``k`` None ranks every matching row.
    ``k`` below 1 is an error.  Fewer rows come back only when fewer match.
    """
    f = resolve_field(df, field)
    if k is not None and k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    base = df
    for p in predicates:
        base = base.where(p)
    scored = with_distance(base.select(id_col, f.name, *keep), f, q).drop(f.name)
    cols = ["rank", id_col, "distance", *keep]
    if k is None:
        ranked = dense_row_number(scored, order_by_distance(id_col), "rank")
        return ranked.withColumn("rank", F.col("rank").cast("int")).select(*cols)
    top = scored.orderBy(*order_by_distance(id_col)).limit(k)
    # At most k rows, already in one partition after the limit.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order_by_distance(id_col))))
    return ranked.select(*cols)


def first_valid_vector(
    df: DataFrame, field: VectorField, *, id_col: str = "id", nonzero: bool | None = None
) -> list[float]:
    """The vector of the lowest-id row whose ``field`` is usable.

    Usable means the declared length and finite elements, and a non-zero norm
    when ``nonzero`` (by default: for cosine fields).  One row reaches the
    driver (a top-1 over the table).
    """
    if nonzero is None:
        nonzero = field.metric == "cosine"
    flagged = V.with_vector_ok(df.select(id_col, field.name), field.name, field.dim, "_ok", nonzero=nonzero)
    row = flagged.where("_ok").orderBy(id_col).select(field.name).limit(1).collect()
    if not row:
        raise ValueError(f"no usable {field.name} vector to query with")
    return [float(x) for x in row[0][0]]
