"""Inserts, deletes and snapshots on small collections."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quiver.operators import writes as W
from quiver.plans import writes
from quiver.sources import snapshots as S
from quiver.sources.collections import PRODUCT_COLUMNS, VectorField, field_from_metadata

FIELDS = [VectorField("v", 2, "euclidean")]
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-"), name)


@pytest.fixture(scope="module")
def products(spark):
    rows = [(1, "a", [1.0, 2.0]), (2, "b", [3.0, 4.0]), (3, "a", [1.0, 2.0]), (5, "c", None)]
    return spark.createDataFrame(rows, "id long, name string, v array<double>")


def test_delete_is_by_id_only(spark, products):
    ids = spark.createDataFrame([(3,), (3,), (42,), (None,)], "pid long")
    left = sorted(r["id"] for r in W.delete_ids(products, ids, "pid").collect())
    assert left == [1, 2, 5]


def test_missing_ids_report(spark, products):
    req = spark.createDataFrame([(10, 3), (11, 42), (12, 42), (13, None)], "request_id long, product_id long")
    got = [tuple(r) for r in W.missing_ids(products, req).collect()]
    assert got == [(42, 2, 11)]


def test_delete_needs_exactly_one_form(products):
    with pytest.raises(ValueError):
        W.delete_records(products)
    with pytest.raises(ValueError):
        W.delete_records(products, ids=products.select("id"), records=products)


def test_uuid_insert_ids_are_stored_and_distinct(spark):
    schema = "batch_id long, seq int, name string, v array<double>"
    records = spark.createDataFrame([(1, i, f"n{i}", [1.0, 2.0]) for i in range(50)], schema)
    res = W.insert_uuid(records, FIELDS, ["id", "name", "v"], fresh("uuid"))
    first = {(r["batch_id"], r["seq"]): r["id"] for r in res.inserted.collect()}
    again = {(r["batch_id"], r["seq"]): r["id"] for r in res.inserted.collect()}
    assert first == again and len(set(first.values())) == 50
    assert all(len(u) == 36 and u[14] == "4" and u == u.lower() for u in first.values())


def test_strict_length_check(spark, products):
    assert W.require_valid_lengths(products, FIELDS).count() == 4
    bad = products.unionByName(spark.createDataFrame([(9, "q", [1.0])], products.schema))
    with pytest.raises(ValueError, match="Expected vector of length 2, got 1"):
        W.require_valid_lengths(bad, FIELDS)


def test_snapshot_round_trip_keeps_mark_after_deleting_top_id(spark, products):
    path = fresh("snap")
    survivors = products.where(F.col("id") != 5)
    S.save_snapshot(survivors, "c", FIELDS, path, mark=5)
    snap = S.load_snapshot(spark, path)
    assert snap.mark == 5 and snap.fields == FIELDS
    assert field_from_metadata(snap.rows, "v") == FIELDS[0]
    assert sorted(r["id"] for r in snap.rows.collect()) == [1, 2, 3]
    with pytest.raises(FileExistsError):
        S.save_snapshot(survivors, "c", FIELDS, path)
    with pytest.raises(FileNotFoundError, match="nowhere"):
        S.load_snapshot(spark, fresh("nowhere"))
    schema = "batch_id long, seq int, name string, v array<double>, received_at timestamp"
    new = spark.createDataFrame([(1, 1, "banana", [2.0, 2.0], T0)], schema)
    res = W.insert_sequential(new, snap.fields, ["id", "name", "v"], fresh("append"), base=snap.version)
    assert [r["id"] for r in res.inserted.collect()] == [6]


def test_write_version_refuses_existing_location(spark, products):
    path = fresh("v1")
    W.write_version(products, path, FIELDS)
    with pytest.raises(FileExistsError):
        W.write_version(products, path, FIELDS)


def test_strict_guard_passes_once_reported_rows_are_removed(spark, tables):
    from quiver.plans import writes as WP

    products = spark.read.parquet(f"{tables}/products.parquet")
    with pytest.raises(ValueError, match="Expected vector of length"):
        WP.validate_vectors_strict(spark, tables)
    bad = WP.validate_vectors_report(spark, tables).select("id").distinct()
    clean = products.join(bad, "id", "left_anti")
    fields = [VectorField("text_vec", 32, "cosine"), VectorField("shape_vec", 4, "euclidean")]
    assert W.require_valid_lengths(clean, fields).count() == products.count() - bad.count()


def test_versions_hold_old_and_new_rows(spark, tables):
    before = writes.products_version(tables)
    first = writes.append_inserts(spark, tables, before)
    second = writes.append_inserts(spark, tables, first.version)
    old, once, twice = (v.read(spark) for v in (before, first.version, second.version))
    new = first.inserted.count()
    assert once.columns == twice.columns == list(PRODUCT_COLUMNS)
    assert (once.count(), twice.count()) == (old.count() + new, old.count() + 2 * new)
    assert W.next_id_base(twice) == W.next_id_base(old) + 2 * new


def test_strict_delete_names_a_missing_id_and_writes_nothing(spark, tables, tmp_path):
    with pytest.raises(W.MissingIdsError, match=r"Record with id \d+ not found in collection products"):
        writes.strict_delete(spark, tables, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
