"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.operators.writes import write_version
from quiver.sources.collections import fresh_path


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is the smallest node that can be reached.

    Each round replaces links by links to the smallest neighbour, first for the
    larger neighbours of every node, then for the smaller ones, until all nodes of
    a component link to its smallest.  The number of rounds grows with the
    logarithm of the longest path.  Null and self links are ignored.
    """

    def ordered(df: DataFrame) -> DataFrame:
        larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        return df.where("a <> b").select(larger, smaller).distinct()

    def stored(df: DataFrame) -> DataFrame:
        return write_version(df, fresh_path(links.sparkSession, "links"))

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    now = stored(ordered(links))
    before, after = None, state(now)
    while before != after:
        around = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("b"), F.least("a", "m").alias("m"))
        outer = now.join(least, "b").select("a", F.col("m").alias("b")).where("a <> b").distinct()
        least = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("l"))
        now = stored(ordered(inner.select("l.a", F.col("l.m").alias("b"))))
        before, after = after, state(now)
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
