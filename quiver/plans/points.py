"""Jobs that move products in and out of vector-store point layouts, and compare versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators import compare as CMP
from quiver.operators import points as PT
from quiver.operators import writes as W
from quiver.plans.writes import products_version
from quiver.sources.collections import (
    PAYLOAD_FIELDS,
    PRODUCT_COLUMNS,
    PRODUCT_SCHEMA,
    fresh_path,
    product_fields,
    read_table,
)
from quiver.sources.versions import Version, publish

PAYLOAD_TYPES = {c: PRODUCT_SCHEMA[c].dataType for c in PAYLOAD_FIELDS}
VECTOR_TYPES = {"text_vec": PRODUCT_SCHEMA["text_vec"].dataType, "shape_vec": PRODUCT_SCHEMA["shape_vec"].dataType}


def _products(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "products")


def _fields(spark: SparkSession, tables: str):
    by_name = product_fields(spark, tables)
    return [by_name[c] for c in PRODUCT_COLUMNS if c in by_name]


def _write_points(points: DataFrame, rejects: DataFrame, spark: SparkSession, label: str, fmt: str) -> DataFrame:
    path = fresh_path(spark, label)
    points.write.format(fmt).save(path)
    rejects.write.parquet(fresh_path(spark, f"{label}-rejects"))
    return spark.read.format(fmt).schema(points.schema).load(path)


def export_named_points(spark: SparkSession, tables: str, fmt: str = "parquet") -> DataFrame:
    """Products as named-vector points (point id, named vectors, payload), written as files."""
    points, rejects = PT.export_named(_products(spark, tables), _fields(spark, tables), list(PAYLOAD_FIELDS))
    return _write_points(points, rejects, spark, "named-points", fmt)


def export_single_points(spark: SparkSession, tables: str, field: str = "text_vec", fmt: str = "parquet") -> DataFrame:
    """Products as one-vector points carrying text_vec, written as files."""
    points, rejects = PT.export_single(
        _products(spark, tables), _fields(spark, tables), list(PAYLOAD_FIELDS), field=field
    )
    return _write_points(points, rejects, spark, "single-points", fmt)


def _import_named(spark: SparkSession, tables: str, points: DataFrame | None = None):
    pts = points if points is not None else read_table(spark, tables, "named_points")
    return PT.import_named(pts, _fields(spark, tables), PAYLOAD_TYPES, VECTOR_TYPES)


def import_named_points(spark: SparkSession, tables: str) -> DataFrame:
    """Named-vector points as typed product rows; repeats dropped, wrong lengths quarantined."""
    rows, quarantine = _import_named(spark, tables)
    quarantine.write.parquet(fresh_path(spark, "import-quarantine"))
    return rows.select("id", *PAYLOAD_FIELDS, "text_vec", "shape_vec")


def import_single_points(spark: SparkSession, tables: str) -> DataFrame:
    """One-vector points as typed rows with text_vec; an empty list is an absent vector."""
    f = product_fields(spark, tables)["text_vec"]
    rows, quarantine = PT.import_single(
        read_table(spark, tables, "single_points"), f, PAYLOAD_TYPES, VECTOR_TYPES["text_vec"]
    )
    quarantine.write.parquet(fresh_path(spark, "import-quarantine"))
    return rows.select("id", *PAYLOAD_FIELDS, "text_vec")


def points_roundtrip_check(spark: SparkSession, tables: str) -> DataFrame:
    """Export to named points, import back, and compare each record with the original."""
    products = _products(spark, tables)
    fields = _fields(spark, tables)
    points, _rejects = PT.export_named(products, fields, list(PAYLOAD_FIELDS))
    path = fresh_path(spark, "roundtrip-points")
    points.write.parquet(path)
    back, _quarantine = _import_named(spark, tables, spark.read.parquet(path))
    back = back.withColumn("id", F.col("id").cast("long"))
    original = products.select("id", *PAYLOAD_FIELDS, "text_vec", "shape_vec")
    scalars = {c: PAYLOAD_TYPES[c] for c in PAYLOAD_FIELDS}
    joined = original.alias("o").join(back.alias("b"), F.col("o.id") == F.col("b.id"), "left")
    eq = F.col("b.id").isNotNull() & CMP.records_equal("b", "o", scalars, [f.name for f in fields])
    return joined.select(F.col("o.id").alias("id"), F.coalesce(eq, F.lit(False)).alias("equal"))


def points_import_append(spark: SparkSession, tables: str, collection: str | None = None) -> DataFrame:
    """Append imported named points to products under new sequential ids; returns point_id -> id.

    Old and new rows become the current version of ``collection``.
    """
    rows, quarantine = _import_named(spark, tables)
    quarantine.write.parquet(fresh_path(spark, "import-quarantine"))
    return _append_points(spark, tables, rows.withColumnRenamed("id", "point_id"), ["point_id"], collection)[1]


def consolidate_stores(spark: SparkSession, tables: str, collection: str | None = None) -> DataFrame:
    """Move the exports of two vector stores into products and read the collection back.

    The points follow the highest product id, named points first, each export in
    the order of its point ids; ``{files}-keys`` beside the new files maps export
    and point id to the new id.  Old and new rows become the current version of
    ``collection``, from which the next insert goes on.
    """
    field = product_fields(spark, tables)["text_vec"]
    named, bad_named = _import_named(spark, tables)
    single, bad_single = PT.import_single(read_table(spark, tables, "single_points"), field, PAYLOAD_TYPES, VECTOR_TYPES["text_vec"])
    tag = lambda named_rows, single_rows: named_rows.withColumn("export", F.lit("named_points")).unionByName(
        single_rows.withColumn("export", F.lit("single_points")), allowMissingColumns=True
    )
    tag(bad_named, bad_single).write.parquet(fresh_path(spark, "import-quarantine"))
    rows = tag(named, single).withColumnRenamed("id", "point_id")
    return _append_points(spark, tables, rows, ["export", "point_id"], collection)[0].read(spark)


def _append_points(spark: SparkSession, tables: str, rows: DataFrame, keys: list[str], collection: str | None) -> tuple[Version, DataFrame]:
    version, numbers = W.append_numbered(
        rows.withColumn("created_at", F.lit(None).cast("timestamp")), _fields(spark, tables), list(PRODUCT_COLUMNS),
        fresh_path(spark, "products-append"), base=products_version(tables), order=keys, keys=keys,
    )
    return publish(spark, version, collection or fresh_path(spark, "products-versions")), numbers


def records_allclose(spark: SparkSession, tables: str, other: DataFrame | None = None) -> DataFrame:
    """Compare products with another version (by default itself) record by record."""
    left = _products(spark, tables)
    right = other if other is not None else _products(spark, tables)
    return CMP.compare_versions(left, right, [f.name for f in _fields(spark, tables)])


def equal_value_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of products with different ids that are equal in every other field."""
    return CMP.equal_pairs(_products(spark, tables), [f.name for f in _fields(spark, tables)])


def equal_value_pairs_skewed(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of equal records in a supplier feed, where copies of one placeholder fill a large share of the rows."""
    return CMP.equal_pairs(read_table(spark, tables, "feed_records"), [f.name for f in _fields(spark, tables)])


def dedupe_equal_values(spark: SparkSession, tables: str, out_path: str | None = None) -> DataFrame:
    """Drop products repeating a smaller id's values (by id) and write the survivors."""
    products = _products(spark, tables)
    repeats = CMP.repeated_ids(products, [f.name for f in _fields(spark, tables)])
    survivors = W.delete_ids(products, repeats, "id")
    return W.write_version(survivors, out_path or fresh_path(spark, "products"), _fields(spark, tables))


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

EXPORT_NAMED_POINTS_SQL = """
SELECT CAST(id AS VARCHAR) AS point_id,
       {'text_vec': text_vec, 'shape_vec': shape_vec} AS vector,
       {'name': name, 'brand': brand, 'category': category, 'price': price, 'stock': stock, 'rating': rating}
         AS payload
FROM products
WHERE (text_vec IS NULL OR len(text_vec) = 32) AND (shape_vec IS NULL OR len(shape_vec) = 4)
"""

EXPORT_SINGLE_POINTS_SQL = """
SELECT CAST(id AS VARCHAR) AS point_id, coalesce(text_vec, CAST([] AS FLOAT[])) AS values,
       {'name': name, 'brand': brand, 'category': category, 'price': price, 'stock': stock, 'rating': rating}
         AS metadata
FROM products WHERE text_vec IS NULL OR len(text_vec) = 32
"""

IMPORT_NAMED_POINTS_SQL = """
WITH one AS (SELECT DISTINCT ON (point_id) * FROM named_points ORDER BY point_id)
SELECT point_id AS id, payload.name AS name, payload.brand AS brand, payload.category AS category,
       payload.price AS price, payload.stock AS stock, payload.rating AS rating,
       vector.text_vec AS text_vec, vector.shape_vec AS shape_vec
FROM one
WHERE (vector.text_vec IS NULL OR len(vector.text_vec) = 32)
  AND (vector.shape_vec IS NULL OR len(vector.shape_vec) = 4)
"""

IMPORT_SINGLE_POINTS_SQL = """
SELECT point_id AS id, metadata.name AS name, metadata.brand AS brand, metadata.category AS category,
       metadata.price AS price, metadata.stock AS stock, metadata.rating AS rating,
       CASE WHEN len(values) = 0 THEN NULL ELSE values END AS text_vec
FROM single_points WHERE len(values) IN (0, 32)
"""

POINTS_ROUNDTRIP_CHECK_SQL = """
SELECT id,
       (text_vec IS NULL OR len(text_vec) = 32) AND (shape_vec IS NULL OR len(shape_vec) = 4)
       AND (price IS NULL OR NOT isnan(price)) AND (rating IS NULL OR NOT isnan(rating))
       AND (text_vec IS NULL OR NOT list_bool_or(list_transform(text_vec, lambda x: isnan(x))))
       AND (shape_vec IS NULL OR NOT list_bool_or(list_transform(shape_vec, lambda x: isnan(x)))) AS equal
FROM products
"""

POINTS_IMPORT_APPEND_SQL = """
WITH one AS (SELECT DISTINCT ON (point_id) * FROM named_points ORDER BY point_id),
good AS (
  SELECT point_id FROM one
  WHERE (vector.text_vec IS NULL OR len(vector.text_vec) = 32)
    AND (vector.shape_vec IS NULL OR len(vector.shape_vec) = 4))
SELECT point_id, (SELECT max(id) FROM products) + row_number() OVER (ORDER BY point_id) AS id FROM good
"""

CONSOLIDATE_STORES_SQL = f"""
WITH points AS (
  SELECT 1 AS export, * FROM ({IMPORT_NAMED_POINTS_SQL})
  UNION ALL BY NAME SELECT 2 AS export, * FROM ({IMPORT_SINGLE_POINTS_SQL}))
SELECT * FROM products
UNION ALL BY NAME
SELECT coalesce((SELECT max(id) FROM products), 0) + row_number() OVER (ORDER BY export, id) AS id,
       name, brand, category, price, stock, rating, NULL AS created_at, text_vec, shape_vec
FROM points
"""

RECORDS_ALLCLOSE_SQL = """
SELECT id,
       CASE WHEN (price IS NOT NULL AND isnan(price)) OR (rating IS NOT NULL AND isnan(rating))
              OR (text_vec IS NOT NULL AND list_bool_or(list_transform(text_vec, lambda x: isnan(x))))
              OR (shape_vec IS NOT NULL AND list_bool_or(list_transform(shape_vec, lambda x: isnan(x))))
            THEN 'different' ELSE 'equal' END AS status
FROM products
"""

EQUAL_VALUE_PAIRS_SQL = """
SELECT a.id AS id_a, b.id AS id_b
FROM products a JOIN products b
  ON a.id < b.id
 AND a.name IS NOT DISTINCT FROM b.name AND a.brand IS NOT DISTINCT FROM b.brand
 AND a.category IS NOT DISTINCT FROM b.category AND a.stock IS NOT DISTINCT FROM b.stock
 AND a.created_at IS NOT DISTINCT FROM b.created_at
 AND ((a.price IS NULL AND b.price IS NULL) OR (a.price = b.price AND NOT isnan(a.price)))
 AND ((a.rating IS NULL AND b.rating IS NULL) OR (a.rating = b.rating AND NOT isnan(a.rating)))
WHERE ((a.text_vec IS NULL AND b.text_vec IS NULL)
       OR (len(a.text_vec) = len(b.text_vec)
           AND list_bool_and(list_transform(list_zip(a.text_vec::DOUBLE[], b.text_vec::DOUBLE[]),
                 lambda p: NOT isnan(p[1]) AND NOT isnan(p[2]) AND abs(p[1] - p[2]) <= 1e-8 + 1e-5 * abs(p[2])))))
  AND ((a.shape_vec IS NULL AND b.shape_vec IS NULL)
       OR (len(a.shape_vec) = len(b.shape_vec)
           AND list_bool_and(list_transform(list_zip(a.shape_vec, b.shape_vec),
                 lambda p: NOT isnan(p[1]) AND NOT isnan(p[2]) AND abs(p[1] - p[2]) <= 1e-8 + 1e-5 * abs(p[2])))))
"""

EQUAL_VALUE_PAIRS_SKEWED_SQL = EQUAL_VALUE_PAIRS_SQL.replace("products", "feed_records")

DEDUPE_EQUAL_VALUES_SQL = f"""
SELECT * FROM products WHERE id NOT IN (SELECT id_b FROM ({EQUAL_VALUE_PAIRS_SQL}))
"""
