"""URL filters: rules for hosts and paths, found by hashes.

A rule names a host and the beginning of a path, and holds for the host and all
its subdomains.  Each URL is expanded into the host suffixes and path prefixes
that a rule could name.  These expressions join the rules on a short prefix of
their SHA-256; the full digests then confirm the match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8  # hex digits of the digest that the join looks at

AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", key: str = "page_id", url: str = "url") -> DataFrame:
    """For every page and URL: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``.  A path starts at
    its slash.  ``rule`` is the rule's host and path together, null where none
    fits; then ``default`` is the verdict.  Null URLs and those without ``://``
    have an empty host and path and fit no rule.  Of rules with the same host and
    path the greatest verdict counts, so ``block`` overrides ``allow``.  Rows that
    repeat both page and URL are judged once and come out as often as they went in.
    """
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    labels, letters = F.size(F.split("host", r"\.")), F.length("path")
    shapes = rules.select(labels.alias("labels"), letters.alias("letters")).distinct().collect()  # few, however many rules
    digest = F.sha2(F.concat("host", "path"), 256)
    known = rules.select(
        F.substring(digest, 1, PREFIX_DIGITS).alias("prefix"),
        digest.alias("rule_digest"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"),
            F.length("host").alias("host_length"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        ).alias("found"),
    )
    address = F.coalesce(F.col(f"`{url}`").cast("string"), F.lit("")).alias("address")
    counted = pages.select(F.col(f"`{key}`").alias("page_id"), address).groupBy("page_id", "address").agg(F.count(F.lit(1)).alias("copies"))
    address = F.col("address")
    parsed = counted.select(
        "page_id",
        "copies",
        F.translate(F.regexp_extract(address, AFTER_SCHEME, 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(address, AFTER_SCHEME, 2).alias("path"),
        F.xxhash64(address).alias("url_hash"),
    )
    expressions = [
        F.when(
            (F.size(F.split("host", r"\.")) >= s["labels"]) & (F.length("path") >= s["letters"]) & (F.col("host") != ""),
            F.concat(F.substring_index("host", ".", -s["labels"]), F.substring("path", 1, s["letters"])),
        )
        for s in shapes
    ]
    candidates = F.array_compact(F.array(*expressions)) if expressions else F.array().cast("array<string>")
    digests = parsed.select("*", F.explode_outer(candidates).alias("expression")).withColumn("digest", F.sha2("expression", 256))
    met = digests.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)).join(known, "prefix", "left")
    best = F.max(F.when(F.col("digest") == F.col("rule_digest"), F.col("found"))).alias("best")
    return (
        met.groupBy("page_id", "host", "path", "url_hash")
        .agg(best, F.max("copies").alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            "page_id",
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )
