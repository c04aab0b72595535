"""The corpus operators applied to the tables of a folder: each function takes (spark, folder) and returns a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm import credentials, decontamination, exactcopies, language, licenses, nearcopies, tokenfiles, toxicity, urlfilter, warc, wordpieces
from quiver.sources.collections import read_table

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

TOXIC_FROM = 0.7

END_ID = 2  # follows every document in token files


def _remainder(key: str, of: int) -> Column:
    """Folds for held-out rows: the CRC-32 of the id's decimal digits, modulo ``of``."""
    return F.crc32(F.col(key).cast("string")) % of


def _list(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """License labels of every document, and where the phrases of LICENSE_PHRASES stand."""
    found = licenses.scan_licenses(read_table(spark, tables, "documents"), LICENSE_PHRASES)
    base = F.filter("detections", lambda d: d["phrase"])
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _list(F.col("base.label")).alias("base_labels"),
        _list(F.col("detections.label")).alias("labels"),
        F.coalesce(F.array_max("detections.score"), F.lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learnt from two thirds of the labels."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(_remainder("doc_id", 3) != 1))
    return toxicity.score_toxicity(docs, model).select(
        "row.doc_id",
        (_remainder("row.doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict of URL_RULES on every page's URL; URLs that no rule fits are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urlfilter.judge_urls(read_table(spark, tables, "pages"), rules)


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document among its near copies."""
    return nearcopies.near_copies(read_table(spark, tables, "documents"))


def benchmark_hits(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    docs, benchmark = read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda total, m: total + m["end"] - m["start"])
    return decontamination.find_benchmark_passages(docs, benchmark).select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )


def exact_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of those whose texts are equal but for white space."""
    return exactcopies.exact_copies(read_table(spark, tables, "documents"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as it is read back from WARC archives of all pages."""
    pages = read_table(spark, tables, "pages")
    archives = warc.write_archives(pages, warc.archive_folder(spark))
    return (
        warc.read_archives(archives, payload=False)
        .where("last")
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    )


def piece_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    docs = read_table(spark, tables, "documents")
    return wordpieces.encoding_digests(docs, wordpieces.model_path()).select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts of each named kind, and all spans as kind:start:end."""
    found = credentials.scan_secrets(read_table(spark, tables, "documents"))
    text = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "row.doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(F.array_join(F.transform(base, text), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", text), ",").alias("spans"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from four fifths of those with a language."""
    docs = read_table(spark, tables, "documents")
    network = language.fit_languages(docs.where(_remainder("doc_id", 5) != 0))
    return language.predict_languages(docs, network).select(
        "row.doc_id", (_remainder("row.doc_id", 5) == 0).alias("held_out"), "lang_pred", "score"
    )


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place, size and checksum, read back from the files of all documents' token ids."""
    docs = read_table(spark, tables, "documents")
    files = tokenfiles.write_token_files(docs, tokenfiles.token_folder(spark), tokenfiles.tokenizer_path(), END_ID)
    return tokenfiles.read_token_files(files, ids=False).select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")


# Reference SQL (DuckDB, tables as views under their names) stating what a query returns.

URL_VERDICTS_SQL = r"""
WITH rules(rule_host, rule_path, verdict) AS (
  VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
         ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
parsed AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '(?s)^.*?://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '(?s)^.*?://[^/?#]*([^?#]*)', 1) AS path
  FROM pages)
SELECT page_id, host, path,
       arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
       coalesce(arg_max(verdict, length(rule_host || rule_path)), 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""

EXACT_COPY_GROUPS_SQL = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept, text_sha256
FROM texts WINDOW best AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id)
"""
