"""Dense row numbers over a global order, without pulling data into one partition.

A window with ``orderBy`` and no ``partitionBy`` makes Spark move every row to a
single task.  Instead the rows are range-partitioned and sorted, the sorted
layout is pinned by a reliable checkpoint, each partition is counted, and the
prefix sums of those counts (one number per partition, the only thing that
reaches the driver) give every row its global position:
``offset[partition] + position in partition + 1``.

The same routine assigns sequential ids on insert, where the ids must continue
densely after the collection's current highest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiver.sources.collections import scratch_root

_POS_BITS = 33  # monotonically_increasing_id: partition index above, position below


def dense_row_number(df: DataFrame, order: list[Column], name: str = "row_number", start: int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (which must be a total order)."""
    spark = df.sparkSession
    scratch_root(spark)  # makes sure a reliable checkpoint folder is set
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    tagged = sorted_df.withColumn("_mid", F.monotonically_increasing_id())
    counts = (
        tagged.select(F.shiftright("_mid", _POS_BITS).alias("_part"))
        .groupBy("_part")
        .count()
        .orderBy("_part")
        .collect()
    )
    offsets, running = [], start
    for r in counts:
        offsets.append((int(r["_part"]), running))
        running += int(r["count"])
    if not offsets:
        return sorted_df.withColumn(name, F.lit(None).cast("long")).limit(0)
    off_df = spark.createDataFrame(offsets, T.StructType([
        T.StructField("_part", T.LongType()), T.StructField("_offset", T.LongType())
    ]))
    # One row per partition: a bounded broadcast.
    return (
        tagged.withColumn("_part", F.shiftright("_mid", _POS_BITS))
        .join(F.broadcast(off_df), "_part")
        .withColumn(name, F.col("_offset") + F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
        .drop("_mid", "_part", "_offset")
    )
