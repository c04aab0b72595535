"""Jobs that change the product collection: validate, delete, insert, snapshot.

The input tables are never modified.  Every job writes its result as a new
location in the shared folder (see ``quiver.sources.collections.scratch_root``)
and returns what it wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quiver.operators import filters as P
from quiver.operators import writes as W
from quiver.sources import snapshots as S
from quiver.sources.collections import PRODUCT_COLUMNS, fresh_path, product_fields, read_table, table_path
from quiver.sources.versions import Version, publish, published


def _products(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "products")


def _fields(spark: SparkSession, tables: str):
    """Declared vector fields in the collection's column order."""
    by_name = product_fields(spark, tables)
    return [by_name[c] for c in PRODUCT_COLUMNS if c in by_name]


def validate_vectors_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored vector whose length differs from its field's declared dimension."""
    return W.length_violations(_products(spark, tables), _fields(spark, tables))


def validate_vectors_strict(spark: SparkSession, tables: str) -> DataFrame:
    """The products unchanged if every vector has its declared length; otherwise an error."""
    return W.require_valid_lengths(_products(spark, tables), _fields(spark, tables))


def delete_by_ids(spark: SparkSession, tables: str, out_path: str | None = None) -> DataFrame:
    """Remove every product named by a delete request and write the survivors as a new version."""
    survivors = W.delete_ids(_products(spark, tables), read_table(spark, tables, "product_deletes"), "product_id")
    return W.write_version(survivors, out_path or fresh_path(spark, "products"), _fields(spark, tables))


def delete_by_ids_strict(spark: SparkSession, tables: str, out_path: str | None = None) -> DataFrame:
    """Report requested ids missing from products; delete only when none is missing.

    Returns the report of missing ids.  When it is not empty the delete is
    refused (nothing is written) and :class:`quiver.operators.writes.MissingIdsError`
    is raised by :func:`strict_delete`; this job returns the report instead.
    """
    try:
        return strict_delete(spark, tables, out_path)
    except W.MissingIdsError as err:
        return err.report


def strict_delete(spark: SparkSession, tables: str, out_path: str | None = None) -> DataFrame:
    """Delete requested ids, refusing the whole delete when any requested id is absent."""
    products = _products(spark, tables)
    deletes = read_table(spark, tables, "product_deletes")
    report = W.missing_ids(products, deletes).cache()
    first = report.orderBy("product_id").limit(3).collect()
    if first:
        ids = ", ".join(str(r["product_id"]) for r in first)
        msg = "; ".join(f"Record with id {r['product_id']} not found in collection products" for r in first)
        raise W.MissingIdsError(f"{msg} (delete refused; first missing ids: {ids})", report)
    W.write_version(
        W.delete_ids(products, deletes, "product_id"), out_path or fresh_path(spark, "products"), _fields(spark, tables)
    )
    return report


def delete_records_by_filter(spark: SparkSession, tables: str, out_path: str | None = None) -> DataFrame:
    """Delete the records of the query category == 'general' AND stock == 0, by their ids."""
    products = _products(spark, tables)
    matched = P.where_all(products, P.eq("category", "general"), P.eq("stock", 0)).select("id")
    survivors = W.delete_records(products, records=matched)
    return W.write_version(survivors, out_path or fresh_path(spark, "products"), _fields(spark, tables))


def bulk_insert_sequential(spark: SparkSession, tables: str, out_path: str | None = None) -> DataFrame:
    """Append product_inserts with ids after the current highest id.

    Repeated deliveries collapse to one record; records with a wrong-length
    vector are quarantined (written aside with their message).  The new rows go
    to a new location that, with the existing table, forms the next version.
    """
    res = append_inserts(spark, tables, products_version(tables), out_path)
    return res.inserted.select("id", "batch_id", "seq", "name", "category", "price")


def products_version(tables: str) -> Version:
    """The stored products as a version that inserts can be added to."""
    return Version((table_path(tables, "products"),), PRODUCT_COLUMNS)


def append_inserts(spark: SparkSession, tables: str, version: Version, out_path: str | None = None) -> W.InsertResult:
    """Add product_inserts to any version of products; the result's ``version`` reads old and new rows."""
    res = W.insert_sequential(
        read_table(spark, tables, "product_inserts"), _fields(spark, tables), list(PRODUCT_COLUMNS),
        out_path or fresh_path(spark, "products-append"), base=version,
    )
    res.quarantine.write.parquet(fresh_path(spark, "insert-quarantine"))
    return res


def bulk_insert_uuid(spark: SparkSession, tables: str, out_path: str | None = None) -> DataFrame:
    """Append product_inserts to a UUID-keyed table under fresh random ids, stored on write."""
    res = W.insert_uuid(
        read_table(spark, tables, "product_inserts"), _fields(spark, tables), list(PRODUCT_COLUMNS),
        out_path or fresh_path(spark, "products-uuid"),
    )
    res.quarantine.write.parquet(fresh_path(spark, "insert-quarantine"))
    return res.inserted.select("id", "batch_id", "seq", "name", "category", "price")


def snapshot_save(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Save products with ids, vector declarations and the id mark as a snapshot."""
    return S.save_snapshot(
        _products(spark, tables), "products", _fields(spark, tables), path or fresh_path(spark, "snapshot")
    )


def snapshot_load(spark: SparkSession, tables: str, path: str | None = None, collection: str | None = None) -> DataFrame:
    """Load a snapshot (by default one just saved from products) as the current version of ``collection``."""
    if path is None:
        path = fresh_path(spark, "snapshot")
        S.save_snapshot(_products(spark, tables), "products", _fields(spark, tables), path)
    collection = collection or fresh_path(spark, "products-versions")
    S.restore_snapshot(spark, path, collection)
    return published(spark, collection).read(spark)


def snapshot_resume_insert(spark: SparkSession, tables: str) -> DataFrame:
    """Delete, save, load, then insert: new ids continue from the stored mark, never reusing one."""
    products = _products(spark, tables)
    survivors = W.delete_ids(products, read_table(spark, tables, "product_deletes"), "product_id")
    snap, collection = fresh_path(spark, "snapshot"), fresh_path(spark, "products-versions")
    S.save_snapshot(survivors, "products", _fields(spark, tables), snap, mark=W.next_id_base(products))
    S.restore_snapshot(spark, snap, collection)
    res = append_inserts(spark, tables, published(spark, collection))
    publish(spark, res.version, collection)
    return res.inserted.select("batch_id", "seq", "id")


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

VALIDATE_VECTORS_REPORT_SQL = """
SELECT id, 'text_vec' AS field, 32 AS expected, CAST(len(text_vec) AS INTEGER) AS actual,
       printf('Expected vector of length %d, got %d', 32, len(text_vec)) AS message
FROM products WHERE text_vec IS NOT NULL AND len(text_vec) <> 32
UNION ALL
SELECT id, 'shape_vec', 4, CAST(len(shape_vec) AS INTEGER),
       printf('Expected vector of length %d, got %d', 4, len(shape_vec))
FROM products WHERE shape_vec IS NOT NULL AND len(shape_vec) <> 4
"""

DELETE_BY_IDS_SQL = """
SELECT * FROM products
WHERE id NOT IN (SELECT product_id FROM product_deletes WHERE product_id IS NOT NULL)
"""

DELETE_BY_IDS_STRICT_SQL = """
SELECT product_id, count(*) AS requests, min(request_id) AS first_request_id
FROM product_deletes
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
GROUP BY product_id
"""

DELETE_RECORDS_BY_FILTER_SQL = """
SELECT * FROM products WHERE id NOT IN (SELECT id FROM products WHERE category = 'general' AND stock = 0)
"""

BULK_INSERT_SEQUENTIAL_SQL = """
WITH one AS (SELECT DISTINCT ON (batch_id, seq) * FROM product_inserts ORDER BY batch_id, seq),
good AS (
  SELECT * FROM one
  WHERE (text_vec IS NULL OR len(text_vec) = 32) AND (shape_vec IS NULL OR len(shape_vec) = 4))
SELECT (SELECT coalesce(max(id), 0) FROM products)
         + row_number() OVER (ORDER BY received_at, batch_id, seq) AS id,
       batch_id, seq, name, category, price
FROM good
"""

SNAPSHOT_SAVE_SQL = """
SELECT 'products' AS collection, count(*) AS row_count, max(id) AS max_id,
       (SELECT CAST(count(*) AS INTEGER) FROM vector_fields WHERE collection = 'products') AS vector_fields
FROM products
"""

SNAPSHOT_LOAD_SQL = """
SELECT id, name, brand, category, price, stock, rating, created_at, text_vec, shape_vec FROM products
"""

SNAPSHOT_RESUME_INSERT_SQL = """
WITH one AS (SELECT DISTINCT ON (batch_id, seq) * FROM product_inserts ORDER BY batch_id, seq),
good AS (
  SELECT * FROM one
  WHERE (text_vec IS NULL OR len(text_vec) = 32) AND (shape_vec IS NULL OR len(shape_vec) = 4))
SELECT batch_id, seq,
       (SELECT coalesce(max(id), 0) FROM products) + row_number() OVER (ORDER BY received_at, batch_id, seq) AS id
FROM good
"""
