"""Vector-store point layouts: export a collection to them and import it back.

Two layouts are supported:

* **named vectors**: ``{point_id, vector: {field: [..], ...}, payload: {...}}``,
  one struct member per declared vector field (a null member is an absent
  vector);
* **single vector**: ``{point_id, values: [..], metadata: {...}}``, for stores
  that hold exactly one vector per point; an empty ``values`` list means the
  point has no vector.

Export and import are plain projections, so they run as one scan and one write
at any size.  Vectors of the wrong length are set aside (rejected on export,
quarantined on import) with the collection's length-check message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiver.functions import vectors as V
from quiver.operators.writes import first_violation
from quiver.sources.collections import VectorField


class LayoutError(ValueError):
    pass


def _lengths_ok(fields: list[VectorField]) -> Column:
    ok = F.lit(True)
    for f in fields:
        ok = ok & (F.col(f.name).isNull() | (F.size(F.col(f.name)) == f.dim))
    return ok


def export_named(df: DataFrame, fields: list[VectorField], payload: list[str]) -> tuple[DataFrame, DataFrame]:
    """(points, rejects): rows whose non-null vectors all have their declared lengths become points."""
    ok = _lengths_ok(fields)
    points = df.where(ok).select(
        F.col("id").cast("string").alias("point_id"),
        F.struct(*[F.col(f.name) for f in fields]).alias("vector"),
        F.struct(*[F.col(c) for c in payload]).alias("payload"),
    )
    rejects = df.where(~ok).select("id", first_violation(df, fields).alias("message"))
    return points, rejects


def export_single(
    df: DataFrame, fields: list[VectorField], payload: list[str], field: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """(points, rejects) in the one-vector layout; ``values`` is empty for a null vector.

    Without ``field`` the collection must have exactly one vector field.
    """
    if field is None:
        if len(fields) != 1:
            raise LayoutError(
                f"the single-vector layout must have exactly one vector field, got {len(fields)}; choose one"
            )
        chosen = fields[0]
    else:
        matches = [f for f in fields if f.name == field]
        if not matches:
            raise LayoutError(f"{field} is not a declared vector field")
        chosen = matches[0]
    ok = _lengths_ok([chosen])
    vec_type = df.schema[chosen.name].dataType
    points = df.where(ok).select(
        F.col("id").cast("string").alias("point_id"),
        F.coalesce(F.col(chosen.name), F.array().cast(vec_type)).alias("values"),
        F.struct(*[F.col(c) for c in payload]).alias("metadata"),
    )
    rejects = df.where(~ok).select("id", first_violation(df, [chosen]).alias("message"))
    return points, rejects


def _member(struct_col: str, schema: T.StructType, name: str, dtype: T.DataType) -> Column:
    """``struct_col.name`` cast to ``dtype``; null when the struct or the member is absent."""
    st = schema[struct_col].dataType
    if isinstance(st, T.StructType) and name in st.fieldNames():
        return F.col(f"{struct_col}.{name}").cast(dtype)
    return F.lit(None).cast(dtype)


def import_named(
    points: DataFrame, fields: list[VectorField], payload_types: dict[str, T.DataType],
    vector_types: dict[str, T.DataType],
) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) from named-vector points.

    Rows sharing a point_id are one point.  A point whose present vectors do not
    all have their declared lengths is quarantined with its message.  Values are
    kept as given.
    """
    one = points.dropDuplicates(["point_id"])
    flat = one.select(
        F.col("point_id").alias("id"),
        *[_member("payload", one.schema, c, t).alias(c) for c, t in payload_types.items()],
        *[_member("vector", one.schema, f.name, vector_types[f.name]).alias(f.name) for f in fields],
    )
    msg = first_violation(flat, fields)
    tagged = flat.withColumn("_violation", msg)
    rows = tagged.where(F.col("_violation").isNull()).drop("_violation")
    quarantine = tagged.where(F.col("_violation").isNotNull()).select(
        F.col("id").alias("point_id"), F.col("_violation").alias("message")
    )
    return rows, quarantine


def import_single(
    points: DataFrame, field: VectorField, payload_types: dict[str, T.DataType], vector_type: T.DataType
) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) from one-vector points; an empty ``values`` list becomes a null vector."""
    n = F.size(F.col("values"))
    vec = F.when(F.col("values").isNull() | (n == 0), F.lit(None).cast(vector_type)).otherwise(
        F.col("values").cast(vector_type)
    )
    flat = points.select(
        F.col("point_id").alias("id"),
        *[_member("metadata", points.schema, c, t).alias(c) for c, t in payload_types.items()],
        vec.alias(field.name),
    )
    bad = F.col(field.name).isNotNull() & (F.size(F.col(field.name)) != field.dim)
    rows = flat.where(~bad)
    quarantine = flat.where(bad).select(
        F.col("id").alias("point_id"), V.length_message(field.dim, F.size(F.col(field.name))).alias("message")
    )
    return rows, quarantine
