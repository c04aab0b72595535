"""Table-scale search jobs: every search request, or every product, answered in one job.

All of these run on the blocked exact engine of ``quiver.operators.blocks``:
the product table stays partitioned where it lies, each task keeps a running
top-k per query, and a window on ``query_id`` merges the partial lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.functions import vectors as V
from quiver.operators import blocks
from quiver.operators.distinct import search_distinct
from quiver.operators.requests import answer_requests, classify_requests
from quiver.sources.collections import fresh_path, product_fields, read_table


BLOCK_BYTES = 1 << 16  # query vectors in a block of the blocked join
BLOCK_ROWS = 20_000  # products in a block
REPEAT = 0.001  # cosine distance up to which two descriptions are one item


def _products(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "products")


def valid_requests(spark: SparkSession, tables: str, field: str) -> DataFrame:
    """Requests naming exactly ``field`` whose vector is usable for it (length, finite, non-zero for cosine)."""
    f = product_fields(spark, tables)[field]
    req = read_table(spark, tables, "search_requests").where(F.col("field") == field)
    req = V.with_vector_ok(req, "vector", f.dim, "_ok", nonzero=f.metric == "cosine")
    return req.where("_ok").drop("_ok")


def knn_join(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Exact top-10 cosine neighbours on text_vec for every valid text_vec request."""
    f = product_fields(spark, tables)["text_vec"]
    return blocks.knn_search(
        _products(spark, tables), valid_requests(spark, tables, "text_vec"),
        vec_col=f.name, dim=f.dim, metric=f.metric, k=k,
    )


def knn_join_blocked(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """As :func:`knn_join`, for a query table that no worker could hold: blocks of both tables meet in pairs.

    The answers are stored and compared with those of :func:`knn_join`; any
    difference is an error.
    """
    f, path = product_fields(spark, tables)["text_vec"], fresh_path(spark, "blocked-answers")
    blocks.knn_search(
        _products(spark, tables), valid_requests(spark, tables, "text_vec"), vec_col=f.name, dim=f.dim, metric=f.metric,
        k=k, broadcast_bytes=BLOCK_BYTES, block_rows=BLOCK_ROWS,
    ).write.parquet(path)
    answers, other = spark.read.parquet(path), knn_join(spark, tables, k)
    both = answers.select(F.lit(1).alias("side"), "*").unionByName(other.select(F.lit(-1).alias("side"), "*"))
    differing = both.groupBy("query_id", "rank", "id", "distance").agg(F.sum("side").alias("side")).where("side <> 0").limit(1).collect()
    if differing:
        raise RuntimeError(f"the blocked join differs from the broadcast one: {differing[0]}")
    return answers


def knn_join_euclidean(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Exact top-10 Euclidean neighbours on shape_vec for every valid shape_vec request."""
    f = product_fields(spark, tables)["shape_vec"]
    return blocks.knn_search(
        _products(spark, tables), valid_requests(spark, tables, "shape_vec"),
        vec_col=f.name, dim=f.dim, metric=f.metric, k=k,
    )


def self_knn(df: DataFrame, *, id_col: str, vec_col: str, dim: int, metric: str, k: int) -> DataFrame:
    """The k nearest other rows of every usable row: (id, rank, neighbor_id, distance)."""
    usable = V.with_vector_ok(df.select(id_col, vec_col), vec_col, dim, "_ok", nonzero=metric == "cosine")
    usable = usable.where("_ok").drop("_ok")
    res = blocks.knn_search(
        usable, blocks.self_queries(usable, id_col=id_col, vec_col=vec_col),
        vec_col=vec_col, dim=dim, metric=metric, k=k, id_col=id_col,
        include_invalid=False, exclude_self=True,
    )
    return res.select(F.col("query_id").alias(id_col), "rank", F.col("id").alias("neighbor_id"), "distance")


def knn_self_join(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Exact ten-nearest-neighbour graph of the products on text_vec (cosine)."""
    f = product_fields(spark, tables)["text_vec"]
    return self_knn(_products(spark, tables), id_col="id", vec_col=f.name, dim=f.dim, metric=f.metric, k=k)


def embeddings_self_knn(spark: SparkSession, tables: str, k: int = 10, dim: int = 64) -> DataFrame:
    """For every shared embedding, its ten nearest other embeddings by cosine."""
    emb = read_table(spark, tables, "embeddings")
    return self_knn(emb, id_col="vec_id", vec_col="embedding", dim=dim, metric="cosine", k=k)


def validate_search_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Each search request as 'ok' or 'rejected' with the first reason it cannot run."""
    return classify_requests(
        read_table(spark, tables, "search_requests"), list(product_fields(spark, tables).values())
    ).select("query_id", "status", "reason")


def search_requests_replay(spark: SparkSession, tables: str, rejects_path: str | None = None) -> DataFrame:
    """Answer every search request (pre-filter, search its field, top k); rejects are written aside."""
    fields = list(product_fields(spark, tables).values())
    answers, rejects = answer_requests(_products(spark, tables), read_table(spark, tables, "search_requests"), fields)
    rejects.write.mode("errorifexists").parquet(rejects_path or fresh_path(spark, "request-rejects"))
    return answers


def search_without_repeats(spark: SparkSession, tables: str, limit: float = REPEAT) -> DataFrame:
    """Answer every search request from a feed full of copies, so that each item takes only one place in an answer.

    Two rows are the same item if their description vectors nearly coincide,
    whichever field is searched.  Rejected requests get no rows.
    """
    fields = product_fields(spark, tables)
    asked = classify_requests(read_table(spark, tables, "search_requests"), list(fields.values())).where("status = 'ok'")
    answers = None
    for f in fields.values():
        part = search_distinct(
            read_table(spark, tables, "feed_records"), asked.where(F.col("field") == f.name), field=f, look=fields["text_vec"], limit=limit
        )
        answers = part if answers is None else answers.unionByName(part)
    return answers


def knn_custom_searcher(spark: SparkSession, tables: str, searcher=None, k: int = 10) -> DataFrame:
    """Top-10 for all text_vec requests through a user-supplied search routine run on each block.

    The routine gets a block of usable vectors, the metric, one query and k, and
    returns positions in the block; the positions are re-scored exactly and the
    block answers merged.  The default routine is exact.
    """
    f = product_fields(spark, tables)["text_vec"]
    return blocks.knn_search(
        _products(spark, tables), valid_requests(spark, tables, "text_vec"),
        vec_col=f.name, dim=f.dim, metric=f.metric, k=k, include_invalid=False,
        searcher=searcher or blocks.exact_searcher,
    )



# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

TEXT_VEC_USABLE = """
  len(text_vec) = 32
  AND NOT list_bool_or(list_transform(text_vec::DOUBLE[], lambda x: isnan(x) OR isinf(x)))
  AND list_sum(list_transform(text_vec::DOUBLE[], lambda x: x * x)) > 0
"""

KNN_JOIN_SQL = f"""
WITH q AS (
  SELECT query_id, vector FROM search_requests
  WHERE field = 'text_vec' AND len(vector) = 32
    AND NOT list_bool_or(list_transform(vector, lambda x: isnan(x) OR isinf(x)))
    AND list_sum(list_transform(vector, lambda x: x * x)) > 0),
d AS (
  SELECT query_id, id,
         CASE WHEN {TEXT_VEC_USABLE}
              THEN greatest(0.0, 1 - (list_sum(list_transform(list_zip(text_vec::DOUBLE[], vector), lambda p: p[1] * p[2])) / (sqrt(list_sum(list_transform(text_vec::DOUBLE[], lambda x: x * x))) * sqrt(list_sum(list_transform(vector, lambda x: x * x)))))) END AS distance
  FROM q CROSS JOIN products)
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance NULLS LAST, id) AS rank FROM d)
WHERE rank <= 10
"""

KNN_JOIN_EUCLIDEAN_SQL = """
WITH q AS (
  SELECT query_id, vector FROM search_requests
  WHERE field = 'shape_vec' AND len(vector) = 4
    AND NOT list_bool_or(list_transform(vector, lambda x: isnan(x) OR isinf(x)))),
d AS (
  SELECT query_id, id,
         CASE WHEN len(shape_vec) = 4 AND NOT list_bool_or(list_transform(shape_vec, lambda x: isnan(x)))
              THEN sqrt(list_sum(list_transform(list_zip(shape_vec, vector), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) END AS distance
  FROM q CROSS JOIN products)
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance NULLS LAST, id) AS rank FROM d)
WHERE rank <= 10
"""

KNN_SELF_JOIN_SQL = f"""
WITH v AS (SELECT id, text_vec::DOUBLE[] AS vec FROM products WHERE {TEXT_VEC_USABLE}),
d AS (
  SELECT a.id, b.id AS neighbor_id, greatest(0.0, 1 - (list_sum(list_transform(list_zip(a.vec, b.vec), lambda p: p[1] * p[2])) / (sqrt(list_sum(list_transform(a.vec, lambda x: x * x))) * sqrt(list_sum(list_transform(b.vec, lambda x: x * x)))))) AS distance
  FROM v a JOIN v b ON a.id <> b.id)
SELECT id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance, neighbor_id) AS rank FROM d)
WHERE rank <= 10
"""

EMBEDDINGS_SELF_KNN_SQL = """
WITH v AS (
  SELECT vec_id, embedding::DOUBLE[] AS vec FROM embeddings
  WHERE len(embedding) = 64
    AND NOT list_bool_or(list_transform(embedding::DOUBLE[], lambda x: isnan(x) OR isinf(x)))
    AND list_sum(list_transform(embedding::DOUBLE[], lambda x: x * x)) > 0),
d AS (
  SELECT a.vec_id, b.vec_id AS neighbor_id, greatest(0.0, 1 - (list_sum(list_transform(list_zip(a.vec, b.vec), lambda p: p[1] * p[2])) / (sqrt(list_sum(list_transform(a.vec, lambda x: x * x))) * sqrt(list_sum(list_transform(b.vec, lambda x: x * x)))))) AS distance
  FROM v a JOIN v b ON a.vec_id <> b.vec_id)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY distance, neighbor_id) AS rank FROM d)
WHERE rank <= 10
"""

VALIDATE_SEARCH_REQUESTS_SQL = """
WITH f AS (SELECT DISTINCT field, dim, metric FROM vector_fields WHERE collection = 'products'),
r AS (
  SELECT s.query_id, s.vector, s.k, f.field AS known, f.dim, f.metric,
         list_sum(list_transform(s.vector, lambda x: x * x)) AS sq
  FROM search_requests s LEFT JOIN f ON s.field = f.field)
SELECT query_id,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason
FROM (
  SELECT query_id,
         CASE WHEN known IS NULL THEN 'unknown field'
              WHEN vector IS NULL OR len(vector) <> dim
                   OR list_bool_or(list_transform(vector, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
                THEN 'bad vector'
              WHEN metric = 'cosine' AND sq = 0 THEN 'zero vector'
              WHEN k IS NULL OR k < 1 THEN 'bad k'
         END AS reason
  FROM r)
"""


def replay_sql(rows: str = "products", condition: str = "") -> str:
    """The answers to all search requests among ``rows``; ``condition`` may relate a row ``p`` to a request ``q``."""
    return f"""
WITH f AS (SELECT DISTINCT field, dim, metric FROM vector_fields WHERE collection = 'products'),
ok AS (
  SELECT s.* FROM search_requests s JOIN f ON s.field = f.field
  WHERE s.vector IS NOT NULL AND len(s.vector) = f.dim
    AND NOT list_bool_or(list_transform(s.vector, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
    AND NOT (f.metric = 'cosine' AND list_sum(list_transform(s.vector, lambda x: x * x)) = 0)
    AND s.k IS NOT NULL AND s.k >= 1),
cand AS (
  SELECT q.query_id, q.k, p.id,
         CASE WHEN q.field = 'text_vec' THEN
                CASE WHEN {TEXT_VEC_USABLE.replace('text_vec', 'p.text_vec')}
                     THEN greatest(0.0, 1 - (list_sum(list_transform(list_zip(p.text_vec::DOUBLE[], q.vector), lambda p: p[1] * p[2])) / (sqrt(list_sum(list_transform(p.text_vec::DOUBLE[], lambda x: x * x))) * sqrt(list_sum(list_transform(q.vector, lambda x: x * x)))))) END
              ELSE
                CASE WHEN len(p.shape_vec) = 4 AND NOT list_bool_or(list_transform(p.shape_vec, lambda x: isnan(x)))
                     THEN sqrt(list_sum(list_transform(list_zip(p.shape_vec, q.vector), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) END
         END AS distance
  FROM ok q JOIN {rows} p
    ON (q.category IS NULL OR p.category = q.category)
   AND (q.min_price IS NULL OR p.price >= q.min_price)
   AND (q.max_price IS NULL OR p.price <= q.max_price) {condition})
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance NULLS LAST, id) AS rank FROM cand)
WHERE rank <= k
"""


SEARCH_REQUESTS_REPLAY_SQL = replay_sql()

KNN_CUSTOM_SEARCHER_SQL = f"""
WITH q AS (
  SELECT query_id, vector FROM search_requests
  WHERE field = 'text_vec' AND len(vector) = 32
    AND NOT list_bool_or(list_transform(vector, lambda x: isnan(x) OR isinf(x)))
    AND list_sum(list_transform(vector, lambda x: x * x)) > 0),
d AS (
  SELECT query_id, id, greatest(0.0, 1 - (list_sum(list_transform(list_zip(text_vec::DOUBLE[], vector), lambda p: p[1] * p[2])) / (sqrt(list_sum(list_transform(text_vec::DOUBLE[], lambda x: x * x))) * sqrt(list_sum(list_transform(vector, lambda x: x * x)))))) AS distance
  FROM q CROSS JOIN products WHERE {TEXT_VEC_USABLE})
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, id) AS rank FROM d)
WHERE rank <= 10
"""
