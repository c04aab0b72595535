"""Jobs that score or search the product collection against one query vector.

The query vector is taken from the data itself (the lowest-id product with a
usable vector), so the jobs grow with the table.  Distances are JVM column
expressions; the k-nearest searches are a per-task top-k plus one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.functions import vectors as V
from quiver.operators import filters as P
from quiver.operators.search import first_valid_vector, knn, with_distance
from quiver.sources.collections import VectorField, product_fields, read_table


def _products(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "products")


def score_euclidean(spark: SparkSession, tables: str) -> DataFrame:
    """Euclidean distance of every product's shape_vec to a reference vector."""
    df = _products(spark, tables)
    f = product_fields(spark, tables)["shape_vec"]
    q = first_valid_vector(df, f)
    return with_distance(df.select("id", f.name), f, q).select("id", "distance")


def score_euclidean_squared(spark: SparkSession, tables: str) -> DataFrame:
    """Squared Euclidean distance (no square root; ranks the same)."""
    df = _products(spark, tables)
    f = product_fields(spark, tables)["shape_vec"]
    q = first_valid_vector(df, f)
    return with_distance(df.select("id", f.name), f, q, name="distance_sq", squared=True).select("id", "distance_sq")


def score_cosine(spark: SparkSession, tables: str) -> DataFrame:
    """Cosine distance of every product's text_vec to a reference vector."""
    df = _products(spark, tables)
    f = product_fields(spark, tables)["text_vec"]
    q = first_valid_vector(df, f)
    return with_distance(df.select("id", f.name), f, q).select("id", "distance")


def normalize_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Each text_vec scaled to unit length, with its original norm; the table is not changed."""
    df = _products(spark, tables)
    n, unit = V.normalized(F.col("text_vec"))
    return df.select("id", n.alias("norm"), unit.alias("unit_vec"))


def knn_euclidean(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The 10 products nearest a reference shape_vec."""
    df = _products(spark, tables)
    f = product_fields(spark, tables)["shape_vec"]
    return knn(df, f, first_valid_vector(df, f), k)


def knn_cosine(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The 10 products most similar to a reference text_vec."""
    df = _products(spark, tables)
    f = product_fields(spark, tables)["text_vec"]
    return knn(df, f, first_valid_vector(df, f), k)


def knn_filtered(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Pre-filter (category 'general', price <= 30), then the 10 nearest survivors by cosine."""
    df = _products(spark, tables)
    f = product_fields(spark, tables)["text_vec"]
    q = first_valid_vector(df, f)
    return knn(df, f, q, k, P.eq("category", "general"), P.lte("price", 30.0))


def knn_named_vector(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Search every declared vector field under its own metric; one ranking per field."""
    df = _products(spark, tables)
    parts = []
    for name, f in sorted(product_fields(spark, tables).items()):
        res = knn(df, f, first_valid_vector(df, f, nonzero=True), k)
        parts.append(res.select(F.lit(name).alias("field"), "rank", "id", "distance"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def knn_without_limit(spark: SparkSession, tables: str) -> DataFrame:
    """Every 'garden' product ranked by Euclidean distance to a reference shape_vec."""
    df = _products(spark, tables)
    f = product_fields(spark, tables)["shape_vec"]
    q = first_valid_vector(df, f)
    return knn(df, f, q, None, P.eq("category", "garden"))


def flagship_filtered_knn(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The five embeddings with 2 <= label < 7 nearest embedding 0 by cosine."""
    emb = read_table(spark, tables, "embeddings")
    row = emb.where(F.col("vec_id") == 0).select("embedding").limit(1).collect()
    if not row or row[0][0] is None:
        raise ValueError("embedding 0 is missing")
    q = [float(x) for x in row[0][0]]
    if not V.python_vector_ok(q, len(q), nonzero=True):
        raise ValueError("embedding 0 has a zero norm or non-finite elements")
    f = VectorField("embedding", len(q), "cosine")
    res = knn(emb, f, q, k, P.gte("label", 2), P.lt("label", 7), id_col="vec_id")
    return res.select("rank", "vec_id", "distance")


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.
# A vector is usable when it has the declared length and no NaN or infinite element.

SCORE_EUCLIDEAN_SQL = """
WITH q AS (
  SELECT shape_vec AS v FROM products
  WHERE len(shape_vec) = 4 AND NOT list_bool_or(list_transform(shape_vec, lambda x: isnan(x) OR isinf(x)))
  ORDER BY id LIMIT 1)
SELECT id,
       CASE WHEN len(shape_vec) = 4 AND NOT list_bool_or(list_transform(shape_vec, lambda x: isnan(x)))
            THEN sqrt(list_sum(list_transform(list_zip(shape_vec, (SELECT v FROM q)), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) END AS distance
FROM products
"""

SCORE_EUCLIDEAN_SQUARED_SQL = """
WITH q AS (
  SELECT shape_vec AS v FROM products
  WHERE len(shape_vec) = 4 AND NOT list_bool_or(list_transform(shape_vec, lambda x: isnan(x) OR isinf(x)))
  ORDER BY id LIMIT 1)
SELECT id,
       CASE WHEN len(shape_vec) = 4 AND NOT list_bool_or(list_transform(shape_vec, lambda x: isnan(x)))
            THEN sqrt(list_sum(list_transform(list_zip(shape_vec, (SELECT v FROM q)), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) ^ 2 END AS distance_sq
FROM products
"""

COSINE_USABLE_TEXT = """
  len(text_vec) = 32
  AND NOT list_bool_or(list_transform(text_vec::DOUBLE[], lambda x: isnan(x) OR isinf(x)))
  AND list_sum(list_transform(text_vec::DOUBLE[], lambda x: x * x)) > 0
"""

SCORE_COSINE_SQL = f"""
WITH q AS (SELECT text_vec::DOUBLE[] AS v FROM products WHERE {COSINE_USABLE_TEXT} ORDER BY id LIMIT 1)
SELECT id,
       CASE WHEN {COSINE_USABLE_TEXT}
            THEN greatest(0.0, 1 - (list_sum(list_transform(list_zip(text_vec::DOUBLE[], (SELECT v FROM q)), lambda p: p[1] * p[2])) / (sqrt(list_sum(list_transform(text_vec::DOUBLE[], lambda x: x * x))) * sqrt(list_sum(list_transform((SELECT v FROM q), lambda x: x * x)))))) END AS distance
FROM products
"""

NORMALIZE_VECTORS_SQL = """
SELECT id, CASE WHEN text_vec IS NOT NULL THEN norm END AS norm,
       CASE WHEN norm > 0 AND NOT isnan(norm) AND NOT isinf(norm)
            THEN list_transform(text_vec::DOUBLE[], lambda x: x / norm) END AS unit_vec
FROM (SELECT id, text_vec,
             sqrt(coalesce(list_sum(list_transform(text_vec::DOUBLE[], lambda x: x * x)), 0.0)) AS norm
      FROM products)
"""

KNN_EUCLIDEAN_SQL = """
WITH q AS (
  SELECT shape_vec AS v FROM products
  WHERE len(shape_vec) = 4 AND NOT list_bool_or(list_transform(shape_vec, lambda x: isnan(x) OR isinf(x)))
  ORDER BY id LIMIT 1),
d AS (
  SELECT id, CASE WHEN len(shape_vec) = 4 AND NOT list_bool_or(list_transform(shape_vec, lambda x: isnan(x)))
                  THEN sqrt(list_sum(list_transform(list_zip(shape_vec, (SELECT v FROM q)), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) END AS distance
  FROM products)
SELECT CAST(row_number() OVER (ORDER BY distance NULLS LAST, id) AS INTEGER) AS rank, id, distance
FROM d ORDER BY distance NULLS LAST, id LIMIT 10
"""

KNN_COSINE_SQL = f"""
WITH q AS (SELECT text_vec::DOUBLE[] AS v FROM products WHERE {COSINE_USABLE_TEXT} ORDER BY id LIMIT 1),
d AS (
  SELECT id, CASE WHEN {COSINE_USABLE_TEXT}
                  THEN greatest(0.0, 1 - (list_sum(list_transform(list_zip(text_vec::DOUBLE[], (SELECT v FROM q)), lambda p: p[1] * p[2])) / (sqrt(list_sum(list_transform(text_vec::DOUBLE[], lambda x: x * x))) * sqrt(list_sum(list_transform((SELECT v FROM q), lambda x: x * x)))))) END AS distance
  FROM products)
SELECT CAST(row_number() OVER (ORDER BY distance NULLS LAST, id) AS INTEGER) AS rank, id, distance
FROM d ORDER BY distance NULLS LAST, id LIMIT 10
"""

KNN_FILTERED_SQL = f"""
WITH q AS (SELECT text_vec::DOUBLE[] AS v FROM products WHERE {COSINE_USABLE_TEXT} ORDER BY id LIMIT 1),
d AS (
  SELECT id, CASE WHEN {COSINE_USABLE_TEXT}
                  THEN greatest(0.0, 1 - (list_sum(list_transform(list_zip(text_vec::DOUBLE[], (SELECT v FROM q)), lambda p: p[1] * p[2])) / (sqrt(list_sum(list_transform(text_vec::DOUBLE[], lambda x: x * x))) * sqrt(list_sum(list_transform((SELECT v FROM q), lambda x: x * x)))))) END AS distance
  FROM products WHERE category = 'general' AND price <= 30.0)
SELECT CAST(row_number() OVER (ORDER BY distance NULLS LAST, id) AS INTEGER) AS rank, id, distance
FROM d ORDER BY distance NULLS LAST, id LIMIT 10
"""

KNN_NAMED_VECTOR_SQL = f"""
WITH qs AS (
  SELECT shape_vec AS v FROM products
  WHERE len(shape_vec) = 4 AND NOT list_bool_or(list_transform(shape_vec, lambda x: isnan(x) OR isinf(x)))
    AND list_sum(list_transform(shape_vec, lambda x: x * x)) > 0
  ORDER BY id LIMIT 1),
qt AS (SELECT text_vec::DOUBLE[] AS v FROM products WHERE {COSINE_USABLE_TEXT} ORDER BY id LIMIT 1),
d AS (
  SELECT 'shape_vec' AS field, id,
         CASE WHEN len(shape_vec) = 4 AND NOT list_bool_or(list_transform(shape_vec, lambda x: isnan(x)))
              THEN sqrt(list_sum(list_transform(list_zip(shape_vec, (SELECT v FROM qs)), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) END AS distance
  FROM products
  UNION ALL
  SELECT 'text_vec' AS field, id,
         CASE WHEN {COSINE_USABLE_TEXT}
              THEN greatest(0.0, 1 - (list_sum(list_transform(list_zip(text_vec::DOUBLE[], (SELECT v FROM qt)), lambda p: p[1] * p[2])) / (sqrt(list_sum(list_transform(text_vec::DOUBLE[], lambda x: x * x))) * sqrt(list_sum(list_transform((SELECT v FROM qt), lambda x: x * x)))))) END
  FROM products)
SELECT field, CAST(rank AS INTEGER) AS rank, id, distance FROM (
  SELECT field, id, distance, row_number() OVER (PARTITION BY field ORDER BY distance NULLS LAST, id) AS rank
  FROM d) WHERE rank <= 5
"""

KNN_WITHOUT_LIMIT_SQL = """
WITH q AS (
  SELECT shape_vec AS v FROM products
  WHERE len(shape_vec) = 4 AND NOT list_bool_or(list_transform(shape_vec, lambda x: isnan(x) OR isinf(x)))
  ORDER BY id LIMIT 1),
d AS (
  SELECT id, CASE WHEN len(shape_vec) = 4 AND NOT list_bool_or(list_transform(shape_vec, lambda x: isnan(x)))
                  THEN sqrt(list_sum(list_transform(list_zip(shape_vec, (SELECT v FROM q)), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) END AS distance
  FROM products WHERE category = 'garden')
SELECT row_number() OVER (ORDER BY distance NULLS LAST, id) AS rank, id, distance FROM d
"""

FLAGSHIP_FILTERED_KNN_SQL = """
WITH q AS (SELECT embedding::DOUBLE[] AS v FROM embeddings WHERE vec_id = 0),
d AS (
  SELECT vec_id,
         CASE WHEN len(embedding) = len((SELECT v FROM q))
                   AND NOT list_bool_or(list_transform(embedding::DOUBLE[], lambda x: isnan(x) OR isinf(x)))
                   AND list_sum(list_transform(embedding::DOUBLE[], lambda x: x * x)) > 0
              THEN greatest(0.0, 1 - (list_sum(list_transform(list_zip(embedding::DOUBLE[], (SELECT v FROM q)), lambda p: p[1] * p[2])) / (sqrt(list_sum(list_transform(embedding::DOUBLE[], lambda x: x * x))) * sqrt(list_sum(list_transform((SELECT v FROM q), lambda x: x * x)))))) END AS distance
  FROM embeddings WHERE label >= 2 AND label < 7)
SELECT CAST(row_number() OVER (ORDER BY distance NULLS LAST, vec_id) AS INTEGER) AS rank, vec_id, distance
FROM d ORDER BY distance NULLS LAST, vec_id LIMIT 5
"""
