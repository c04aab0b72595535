"""Jobs that tidy the product catalogue by what lies near what."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.functions import vectors as V
from quiver.operators import blocks
from quiver.operators import writes as W
from quiver.operators.closegroups import close_groups, first_close
from quiver.plans.tablesearch import TEXT_VEC_USABLE
from quiver.plans.writes import products_version
from quiver.sources.collections import PRODUCT_COLUMNS, fresh_path, product_fields, read_table
from quiver.sources.versions import Version, publish, without_ids

NEAR = 0.04  # cosine distance up to which two descriptions are near-duplicates
SAME = 0.001  # and up to which one is a copy of the other
TAKEDOWN = ("owner request", "policy")  # reasons that also hold for copies
VOTERS = 10


def near_duplicate_groups(spark: SparkSession, tables: str, limit: float = NEAR) -> DataFrame:
    """Products whose description vectors nearly coincide, directly or through a chain of others."""
    dim = product_fields(spark, tables)["text_vec"].dim
    return close_groups(read_table(spark, tables, "products"), vec_col="text_vec", dim=dim, limit=limit)


def takedown_with_copies(spark: SparkSession, tables: str, collection: str | None = None, limit: float = SAME) -> DataFrame:
    """Delete requested products and, where the owner or a policy asked, their near-copies under other ids.

    Copies of copies stay.  The products that are left become the current
    version of ``collection``.
    """
    products, f = read_table(spark, tables, "products"), product_fields(spark, tables)["text_vec"]
    requests = read_table(spark, tables, "product_deletes").select(F.col("product_id").alias("id"), F.col("reason").isin(*TAKEDOWN).alias("takedown"))
    asked = requests.where("id is not null").groupBy("id").agg(F.max(F.coalesce("takedown", F.lit(False))).alias("takedown"))
    usable = V.with_vector_ok(products.select("id", f.name), f.name, f.dim, "_ok", nonzero=True).where("_ok").drop("_ok")
    marked = usable.join(asked.where("takedown"), "id", "left_semi")
    copies = first_close(usable.join(asked, "id", "left_anti"), marked, vec_col=f.name, dim=f.dim, limit=limit)
    requested = products.select("id").join(asked, "id", "left_semi")
    removed = requested.select("id", F.lit("requested").alias("cause"), F.lit(None).cast("long").alias("takedown_id")).unionByName(
        copies.select("id", F.lit("copy").alias("cause"), F.col("close_id").alias("takedown_id"))
    )
    removed = W.write_version(removed, fresh_path(spark, "removed"))
    left = without_ids(spark, products_version(tables), removed, fresh_path(spark, "deleted-ids"))
    publish(spark, left, collection or fresh_path(spark, "products-versions"))
    return removed


def fill_missing_categories(spark: SparkSession, tables: str, collection: str | None = None) -> DataFrame:
    """Give products without a category the one most common among their ten nearest neighbours.

    Of equally common ones, that of the nearest neighbour counts.  Products with
    the filled categories become the current version of ``collection``.
    """
    products, fields = read_table(spark, tables, "products"), product_fields(spark, tables)
    f = fields["text_vec"]
    missing = products.where("category is null")
    asked = V.with_vector_ok(missing.select(F.col("id").alias("query_id"), F.col(f.name).alias("vector")), "vector", f.dim, "_ok", nonzero=True)
    known = products.where("category is not null")
    near = blocks.knn_search(
        known, asked.where("_ok").drop("_ok"), vec_col=f.name, dim=f.dim, metric="cosine", k=VOTERS, include_invalid=False
    )
    votes = near.join(known.select("id", "category"), "id").groupBy("query_id", "category").agg(F.count(F.lit(1)).alias("votes"), F.min("rank").alias("nearest"))
    best = votes.groupBy(F.col("query_id").alias("id")).agg(F.max(F.struct("votes", -F.col("nearest"), "category")).alias("best"))
    filled = missing.select("id").join(best, "id", "left").select("id", "best.category", F.coalesce("best.votes", F.lit(0)).alias("votes"))
    filled = W.write_version(filled, fresh_path(spark, "filled-categories"))

    both = products.join(filled.select("id", F.col("category").alias("_filled")), "id", "left")
    whole = both.withColumn("category", F.coalesce("category", "_filled")).select(*PRODUCT_COLUMNS)
    W.write_version(whole, path := fresh_path(spark, "products"), [fields[c] for c in PRODUCT_COLUMNS if c in fields])
    publish(spark, Version((path,), PRODUCT_COLUMNS), collection or fresh_path(spark, "products-versions"))
    return filled


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

COSINE = "1 - list_sum(list_transform(list_zip(a.v, b.v), lambda p: p[1] * p[2])) / (a.norm * b.norm)"

USABLE_SQL = f"""
SELECT id, category, text_vec::DOUBLE[] AS v, sqrt(list_sum(list_transform(text_vec::DOUBLE[], lambda x: x * x))) AS norm
FROM products WHERE {TEXT_VEC_USABLE}
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE rows AS MATERIALIZED ({USABLE_SQL}),
links AS MATERIALIZED (SELECT a.id AS a, b.id AS b FROM rows a JOIN rows b ON a.id <> b.id AND {COSINE} <= {NEAR}),
reached(id, other) AS (SELECT id, id FROM rows UNION SELECT r.id, l.b FROM reached r JOIN links l ON r.other = l.a)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
"""

TAKEDOWN_WITH_COPIES_SQL = f"""
WITH rows AS MATERIALIZED ({USABLE_SQL}),
asked AS (SELECT product_id AS id, bool_or(coalesce(reason IN {TAKEDOWN}, false)) AS takedown FROM product_deletes GROUP BY ALL)
SELECT id, 'requested' AS cause, NULL::BIGINT AS takedown_id FROM products WHERE id IN (SELECT id FROM asked)
UNION ALL
SELECT a.id, 'copy', min(b.id) FROM rows a JOIN rows b ON {COSINE} <= {SAME}
WHERE a.id NOT IN (SELECT id FROM asked WHERE id IS NOT NULL) AND b.id IN (SELECT id FROM asked WHERE takedown)
GROUP BY a.id
"""

FILL_MISSING_CATEGORIES_SQL = f"""
WITH rows AS MATERIALIZED ({USABLE_SQL}),
near AS (
  SELECT a.id, b.category, row_number() OVER (PARTITION BY a.id ORDER BY greatest(0.0, {COSINE}), b.id) AS rank
  FROM rows a JOIN rows b ON a.category IS NULL AND b.category IS NOT NULL QUALIFY rank <= {VOTERS}),
votes AS (SELECT id, category, count(*) AS votes, min(rank) AS nearest FROM near GROUP BY ALL)
SELECT p.id, v.category, coalesce(v.votes, 0) AS votes
FROM products p LEFT JOIN (SELECT DISTINCT ON (id) * FROM votes ORDER BY id, votes DESC, nearest) v ON p.id = v.id
WHERE p.category IS NULL
"""
