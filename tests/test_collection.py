"""Declaring, creating and scanning collections."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quiver.operators import collection as C
from quiver.sources.collections import (
    PRODUCT_SCHEMA,
    CollectionNotRegistered,
    VectorField,
    declared_fields,
    field_from_metadata,
)

CATALOG = "collection string, field string, dim int, metric string"


def test_register_creates_once_with_metadata(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "products")
    catalog = spark.createDataFrame(
        [("products", "text_vec", 32, "cosine"), ("products", "shape_vec", 4, "euclidean"), ("other", "x", 2, "cosine")],
        CATALOG,
    )
    rows = {(r["field"], r["dim"], r["metric"]) for r in C.register_collection(spark, catalog, "products", path, PRODUCT_SCHEMA).collect()}
    assert rows == {("text_vec", 32, "cosine"), ("shape_vec", 4, "euclidean")}
    table = spark.read.parquet(path)
    assert table.count() == 0
    assert field_from_metadata(table, "text_vec") == VectorField("text_vec", 32, "cosine")
    assert field_from_metadata(table, "shape_vec") == VectorField("shape_vec", 4, "euclidean")
    before = sorted(os.listdir(path))
    C.register_collection(spark, catalog, "products", path, PRODUCT_SCHEMA)
    assert sorted(os.listdir(path)) == before
    assert C.scan(C.open_collection(spark, "products", path), ["text_vec", "shape_vec"]).count() == 0


@pytest.mark.parametrize("row", [("products", "v", 3, "dot"), ("products", "v", 0, "cosine")])
def test_bad_declarations_fail(spark, row):
    with pytest.raises(ValueError):
        declared_fields(spark.createDataFrame([row], CATALOG), "products")


def test_unregistered_collection(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="run-"), "nothing")
    with pytest.raises(CollectionNotRegistered, match="Collection products not registered"):
        C.open_collection(spark, "products", missing)


def test_scan_leaves_vectors_unfetched_and_projection_drops_them(spark):
    df = spark.createDataFrame([(1, "a", [1.0, 2.0])], "id long, name string, v array<double>")
    scanned = C.scan(df, ["v"]).first()
    assert scanned["v"] is None and scanned["name"] == "a"
    assert C.project_metadata(df, ["v"]).columns == ["id", "name"]
    mark = C.high_water_mark(df.where(F.col("id") > 5), "c").first()
    assert (mark["max_id"], mark["row_count"]) == (None, 0)
