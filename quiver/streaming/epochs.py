"""Idempotent per-micro-batch output for ``foreachBatch`` sinks.

Structured Streaming replays a micro-batch with the same epoch id after a
failure or restart.  Every attempt at an epoch writes to a directory of its own,
``{table}/epoch={id}/attempt={name}``, which is complete once it holds Spark's
success marker.  An epoch with a complete attempt is never written again, and
readers take complete attempts only, so a replay neither adds nor loses a row,
wherever the earlier attempt stopped.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def complete_attempts(spark: SparkSession, table: str, epoch: int | str = "*") -> dict[int, str]:
    """The directory of each complete epoch."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/epoch={epoch}/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    markers = sorted(status.getPath().toString() for status in found or [])
    return {int(re.search(r"/epoch=(\d+)/", m)[1]): m.removesuffix("/_SUCCESS") for m in reversed(markers)}


def committed(spark: SparkSession, table: str, epoch: int) -> bool:
    return bool(complete_attempts(spark, table, epoch))


def write_epoch(df: DataFrame, table: str, epoch: int) -> bool:
    """Write one epoch's rows unless that epoch is already complete; True when written."""
    if committed(df.sparkSession, table, epoch):
        return False
    df.write.parquet(f"{table.rstrip('/')}/epoch={epoch}/attempt={uuid.uuid4().hex[:12]}")
    return True


def read_epochs(spark: SparkSession, table: str, schema: str, *, before: int | None = None) -> DataFrame:
    """All complete epochs of a table (optionally only those before ``before``)."""
    paths = [path for epoch, path in complete_attempts(spark, table).items() if before is None or epoch < before]
    if not paths:
        return spark.createDataFrame([], schema + ", epoch long")
    return spark.read.option("basePath", table).parquet(*paths).drop("attempt").withColumn("epoch", F.col("epoch").cast("long"))
