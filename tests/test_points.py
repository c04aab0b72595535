"""Point layouts: export, import and the one-vector rule."""

import pytest
from pyspark.sql import types as T

from quiver.operators import points as PT
from quiver.sources.collections import VectorField

PAYLOAD = {"field1": T.StringType()}


def test_single_vector_point_becomes_a_row(spark):
    schema = "point_id string, values array<float>, metadata struct<field1:string>"
    pts = spark.createDataFrame([("1", [1.0] * 128, ("value1",)), ("2", [], ("value2",)), ("3", [1.0], None)], schema)
    field = VectorField("vector", 128, "cosine")
    rows, quarantine = PT.import_single(pts, field, PAYLOAD, T.ArrayType(T.FloatType()))
    got = {r["id"]: (r["field1"], None if r["vector"] is None else len(r["vector"])) for r in rows.collect()}
    assert got == {"1": ("value1", 128), "2": ("value2", None)}
    assert [r["message"] for r in quarantine.collect()] == ["Expected vector of length 128, got 1"]


def test_single_vector_layout_needs_exactly_one_field(spark):
    df = spark.createDataFrame([(1, [1.0], [1.0, 2.0], "a")], "id long, x array<double>, y array<double>, z string")
    two = [VectorField("x", 1, "cosine"), VectorField("y", 2, "euclidean")]
    with pytest.raises(PT.LayoutError, match="must have exactly one vector field"):
        PT.export_single(df, two, ["z"])
    with pytest.raises(PT.LayoutError, match="must have exactly one vector field"):
        PT.export_single(df.drop("x", "y"), [], ["z"])
    points, rejects = PT.export_single(df, two, ["z"], field="y")
    assert points.first()["values"] == [1.0, 2.0] and rejects.count() == 0


def test_named_points_round_trip_and_repeats(spark):
    df = spark.createDataFrame(
        [(1, "a", [1.0, 2.0], [3.0]), (2, "b", None, [4.0]), (3, "c", [1.0], None)],
        "id long, name string, u array<float>, w array<double>",
    )
    fields = [VectorField("u", 2, "cosine"), VectorField("w", 1, "euclidean")]
    points, rejects = PT.export_named(df, fields, ["name"])
    assert sorted(r["id"] for r in rejects.collect()) == [3]
    doubled = points.unionByName(points)
    rows, quarantine = PT.import_named(
        doubled, fields, {"name": T.StringType()},
        {"u": T.ArrayType(T.FloatType()), "w": T.ArrayType(T.DoubleType())},
    )
    got = {r["id"]: (r["name"], r["u"], r["w"]) for r in rows.collect()}
    assert got == {"1": ("a", [1.0, 2.0], [3.0]), "2": ("b", None, [4.0])}
    assert quarantine.count() == 0
