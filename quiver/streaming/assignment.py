"""An inverted-file index that follows the insert and delete streams.

The index's own assignment is never rewritten.  Each micro-batch of inserts adds
the nearest lists of its records; deleted ids are those that the delete stream
has logged.  Both are written once per micro-batch, so after each one, and after
a restart, the assignment holds exactly the searchable records of the collection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators import ivf
from quiver.operators import writes as W
from quiver.streaming.epochs import committed, read_epochs, write_epoch
from quiver.streaming.streams import TOMBSTONES, StreamPaths

ASSIGNED = "assigned"


@dataclass
class LiveAssignment:
    """The stored lists of an index on ``field``, with what the two streams have added and removed."""

    index: ivf.IvfIndex
    field: str
    inserts: StreamPaths
    deletes: StreamPaths

    def follow(self, rows: DataFrame, epoch: int) -> None:
        """Assign the rows that a micro-batch has inserted; the ``follow`` of the insert stream."""
        spark, table = rows.sparkSession, self.inserts.table(ASSIGNED)
        if not committed(spark, table, epoch):
            centroids = ivf.load_centroids(spark, self.index)
            lists = ivf.assign(
                rows, centroids, vec_col=self.field, dim=self.index.dim, metric=self.index.metric, carry=("category", "price", "batch_id", "seq")
            )
            write_epoch(lists, table, epoch)

    def read(self, spark: SparkSession) -> DataFrame:
        """(list_id, id, vector, category, price, batch_id, seq): candidates for :func:`quiver.operators.ivf.search`."""
        old = self.index.assignment(spark)
        new = read_epochs(spark, self.inserts.table(ASSIGNED), f"{_columns(old)}, batch_id long, seq int").drop("epoch")
        gone = read_epochs(spark, self.deletes.table(TOMBSTONES), "product_id long")
        kept = W.delete_ids(old, gone, "product_id")
        return kept.withColumns({"batch_id": F.lit(None).cast("long"), "seq": F.lit(None).cast("int")}).unionByName(new)


def _columns(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
