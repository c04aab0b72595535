"""Jobs over the product collection: scans, projections, metadata filters and id lookups.

Each job takes a Spark session and the folder holding the tables and returns a
lazy DataFrame.  Filters are plain column predicates, so they reach the
Parquet scan as pushed filters and only the projected columns are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators import collection as C
from quiver.operators import filters as P
from quiver.sources.collections import PRODUCT_SCHEMA, product_fields, read_table, table_path


def products(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "products")


def collection_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every product with its scalar fields; vectors are not fetched and come back null."""
    df = C.open_collection(spark, "products", table_path(tables, "products"))
    return C.scan(df, list(product_fields(spark, tables).values()))


def scan_with_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every product with its vectors exactly as stored (not normalised, not checked)."""
    df = C.open_collection(spark, "products", table_path(tables, "products"))
    return C.scan(df, list(product_fields(spark, tables).values()), with_vectors=True)


def project_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Id and the non-vector fields of every product."""
    return C.project_metadata(products(spark, tables), list(product_fields(spark, tables).values()))


def filter_eq(spark: SparkSession, tables: str) -> DataFrame:
    """Products whose category is exactly 'general'."""
    return P.where_all(products(spark, tables), P.eq("category", "general")).select("id", "category", "name", "price")


def filter_eq_null(spark: SparkSession, tables: str) -> DataFrame:
    """Products whose brand is null: equality with a null literal means IS NULL."""
    return P.where_all(products(spark, tables), P.eq("brand", None)).select("id", "name")


def filter_gt(spark: SparkSession, tables: str) -> DataFrame:
    """Products priced strictly above 50 (NaN counts as above every number)."""
    return P.where_all(products(spark, tables), P.gt("price", 50.0)).select("id", "price")


def filter_gte(spark: SparkSession, tables: str) -> DataFrame:
    """Products rated at least 4."""
    return P.where_all(products(spark, tables), P.gte("rating", 4.0)).select("id", "rating")


def filter_lt(spark: SparkSession, tables: str) -> DataFrame:
    """Products with fewer than 5 units in stock."""
    return P.where_all(products(spark, tables), P.lt("stock", 5)).select("id", "stock")


CREATED_BOUND = dt.datetime(2026, 3, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)


def filter_lte(spark: SparkSession, tables: str) -> DataFrame:
    """Products created at or before the end of March 2026 (UTC)."""
    bound = F.lit(CREATED_BOUND).cast("timestamp")
    return products(spark, tables).where(F.col("created_at") <= bound).select("id", "created_at")


def filter_and_three_way(spark: SparkSession, tables: str) -> DataFrame:
    """category == 'general' AND price >= 20 AND rating < 3, in any nesting."""
    pred = P.all_of(P.eq("category", "general"), [P.gte("price", 20.0), P.lt("rating", 3.0)])
    return P.where_all(products(spark, tables), pred).select("id", "category", "price", "rating")


def filter_range_two_sided(spark: SparkSession, tables: str) -> DataFrame:
    """10 <= price <= 25: both bounds apply to the one field."""
    return P.where_all(products(spark, tables), P.gte("price", 10.0), P.lte("price", 25.0)).select("id", "price")


def get_by_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Products whose ids are named by the delete requests; each match once."""
    ids = read_table(spark, tables, "product_deletes")
    return P.get_by_ids(products(spark, tables), ids, ids_col="product_id").select("id", "name", "category", "price")


def get_by_id(spark: SparkSession, tables: str, id_value: int | None = None) -> DataFrame:
    """Exactly one product, by default the one with the smallest id."""
    df = products(spark, tables)
    if id_value is None:
        id_value = df.agg(F.min("id")).first()[0]
    return P.get_by_id(df, id_value).select(
        "id", "name", "brand", "category", "price", "stock", "rating", "created_at"
    )


def limit_by_id(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    """The first 100 'general' products in id order."""
    return P.limit_by_id(products(spark, tables), n, P.eq("category", "general")).select("rank", "id", "name")


def id_high_water_mark(spark: SparkSession, tables: str) -> DataFrame:
    """Highest id and row count of the collection."""
    return C.high_water_mark(products(spark, tables), "products")


def register_collection(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Declare products from the vector_fields catalog and create its table empty if absent.

    The table lies beside the catalog unless ``path`` names another place.
    """
    catalog = read_table(spark, tables, "vector_fields")
    return C.register_collection(spark, catalog, "products", path or table_path(tables, "products"), PRODUCT_SCHEMA)


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

COLLECTION_SCAN_SQL = """
SELECT id, name, brand, category, price, stock, rating, created_at,
       CAST(NULL AS FLOAT[]) AS text_vec, CAST(NULL AS DOUBLE[]) AS shape_vec
FROM products
"""

SCAN_WITH_VECTORS_SQL = """
SELECT id, name, brand, category, price, stock, rating, created_at, text_vec, shape_vec FROM products
"""

PROJECT_METADATA_SQL = """
SELECT id, name, brand, category, price, stock, rating, created_at FROM products
"""

FILTER_EQ_SQL = "SELECT id, category, name, price FROM products WHERE category = 'general'"

FILTER_EQ_NULL_SQL = "SELECT id, name FROM products WHERE brand IS NULL"

FILTER_GT_SQL = "SELECT id, price FROM products WHERE price > 50.0"

FILTER_GTE_SQL = "SELECT id, rating FROM products WHERE rating >= 4.0"

FILTER_LT_SQL = "SELECT id, stock FROM products WHERE stock < 5"

FILTER_LTE_SQL = """
SELECT id, created_at FROM products WHERE created_at <= TIMESTAMPTZ '2026-03-31 23:59:59.999999+00'
"""

FILTER_AND_THREE_WAY_SQL = """
SELECT id, category, price, rating FROM products
WHERE category = 'general' AND price >= 20.0 AND rating < 3.0
"""

FILTER_RANGE_TWO_SIDED_SQL = "SELECT id, price FROM products WHERE price >= 10.0 AND price <= 25.0"

GET_BY_IDS_SQL = """
SELECT id, name, category, price FROM products
WHERE id IN (SELECT product_id FROM product_deletes WHERE product_id IS NOT NULL)
"""

GET_BY_ID_SQL = """
SELECT id, name, brand, category, price, stock, rating, created_at FROM products
WHERE id = (SELECT min(id) FROM products)
"""

LIMIT_BY_ID_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, id, name
FROM products WHERE category = 'general' ORDER BY id LIMIT 100
"""

ID_HIGH_WATER_MARK_SQL = """
SELECT 'products' AS collection, max(id) AS max_id, count(*) AS row_count FROM products
"""

REGISTER_COLLECTION_SQL = """
SELECT DISTINCT collection, field, dim, metric FROM vector_fields WHERE collection = 'products'
"""
