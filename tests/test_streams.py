"""Streams over a landing folder, stopped and restarted from their checkpoint."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from quiver.sources.collections import VectorField
from quiver.streaming import epochs
from quiver.streaming import streams as S

FIELDS = [VectorField("v", 2, "euclidean")]
T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
SCHEMA = "batch_id long, seq int, name string, v array<double>, received_at timestamp"


def scratch():
    return tempfile.mkdtemp(prefix="run-")


def land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_delete_stream_outcomes_do_not_depend_on_batching(spark):
    root = scratch()
    landing = os.path.join(root, "landing")
    paths = S.StreamPaths(os.path.join(root, "ckpt"), os.path.join(root, "out"))
    products = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "id long, name string")
    schema = "request_id long, product_id long, requested_at timestamp, reason string"
    late = [(10, 2, T0 + dt.timedelta(hours=2), None), (11, 7, T0, "gone")]
    early = [(12, 2, T0, None), (13, None, T0, None), (14, 3, T0, None)]
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(landing)

    def start():
        return S.start_delete_stream(
            spark, landing, spark.createDataFrame([], schema).schema, products, paths, files_per_batch=1
        )

    start().awaitTermination()
    spark.createDataFrame(early, schema).coalesce(1).write.mode("append").parquet(landing)
    start().awaitTermination()
    got = {r["request_id"]: r["outcome"] for r in S.request_outcomes(spark, products, paths).collect()}
    assert got == {10: "not_found", 11: "not_found", 12: "deleted", 13: "invalid", 14: "deleted"}
    left = sorted(r["id"] for r in S.current_products(spark, products, paths).collect())
    assert left == [1]
    assert S.current_products(spark, products, paths).where(F.col("id") == 2).count() == 0


def test_an_unfinished_batch_is_written_again_and_read_once(spark, tmp_path):
    table, rows = f"{tmp_path}/log", spark.range(100)
    assert epochs.write_epoch(rows, table, 0) and epochs.write_epoch(rows, table, 1)
    next((tmp_path / "log" / "epoch=1").glob("attempt=*/_SUCCESS")).unlink()  # as if stopped just before the end
    assert epochs.read_epochs(spark, table, "id long").count() == 100
    assert epochs.write_epoch(rows, table, 1) and not epochs.write_epoch(rows, table, 1)
    assert epochs.read_epochs(spark, table, "id long").count() == 200
    assert epochs.read_epochs(spark, table, "id long", before=1).count() == 100
