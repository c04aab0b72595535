"""Streaming writes and searches against a product collection.

Each stream reads a folder of Parquet files as they arrive and keeps its
progress in a checkpoint folder, so a stopped stream restarts where it left off
and every input row is handled exactly once:

* :func:`start_insert_stream` appends records with sequential ids; repeated
  deliveries are dropped by Structured Streaming's own deduplication state;
* :func:`start_delete_stream` applies delete requests and logs each request;
* :func:`start_search_stream` answers search requests against the current
  collection.

Output tables are written one directory per micro-batch (see
``quiver.streaming.epochs``), so a replayed micro-batch never writes twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quiver.operators import writes as W
from quiver.operators.requests import answer_requests
from quiver.sources.collections import VectorField
from quiver.sources.versions import Version
from quiver.streaming.epochs import committed, complete_attempts, read_epochs, write_epoch

INSERT_LOG = "inserted"
MARKS = "marks"
QUARANTINE = "quarantine"
REQUEST_LOG = "requests"
TOMBSTONES = "tombstones"
ANSWERS = "answers"
REJECTS = "rejects"


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "10 seconds")


def _start_with_state_partitions(spark: SparkSession, writer, partitions: int | None) -> StreamingQuery:
    """Start a stateful query with ``partitions`` state partitions.

    Spark fixes a stateful query's partition count from the session setting at
    its first start and keeps it in the checkpoint; the setting is applied only
    while the query starts and restored right after.
    """
    n = partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


@dataclass
class StreamPaths:
    """Where a stream keeps its checkpoint and its output tables."""

    checkpoint: str
    output: str

    def table(self, name: str) -> str:
        return f"{self.output.rstrip('/')}/{name}"


# ---------------------------------------------------------------------------
# Inserts


def start_insert_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    fields: list[VectorField],
    target_columns: list[str],
    paths: StreamPaths,
    *,
    mark: int,
    keys: tuple[str, ...] = ("batch_id", "seq"),
    order: tuple[str, ...] = ("received_at", "batch_id", "seq"),
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    state_partitions: int | None = None,
    follow: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Append arriving records to the collection with ids after ``mark``.

    A record whose keys were seen before, in this micro-batch, an earlier one
    or before a restart, is dropped (streaming deduplication state, kept in the
    checkpoint).  Records with a wrong-length vector are quarantined.  Every
    micro-batch numbers its records densely after the highest id written so
    far, in ``order``, and writes them as one part of the collection.

    ``follow`` gets the rows that a micro-batch has written, and its number, to
    keep other tables current.  It may see a micro-batch again after a restart.
    """
    stream = _new_records(spark, source, schema, keys, files_per_batch)
    log_table = paths.table(INSERT_LOG)
    quarantine_table = paths.table(QUARANTINE)
    log_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields) + ", id long"

    marks_table = paths.table(MARKS)

    def apply(batch: DataFrame, epoch: int) -> None:
        good, bad = W.split_quarantine(batch, fields)
        # The id mark after each earlier micro-batch: one row per micro-batch,
        # so finding where to continue never reads the inserted rows.
        earlier = read_epochs(spark, marks_table, "mark long", before=epoch)
        top = earlier.agg(F.max("mark")).first()[0]
        base = max(mark, int(top)) if top is not None else mark
        numbered = W.number_after(good, base, list(order))
        cols = [c for c in target_columns if c != "id"]
        write_epoch(numbered.select("id", *cols, *keys), log_table, epoch)
        if not committed(spark, marks_table, epoch):
            # Read back from this micro-batch's own (committed) rows, so a replay
            # after a crash between the two writes still records the right mark.
            written = read_epochs(spark, log_table, log_schema).where(F.col("epoch") == epoch)
            top_now = written.agg(F.max("id")).first()[0]
            after = base if top_now is None else int(top_now)
            write_epoch(spark.createDataFrame([(after,)], "mark long"), marks_table, epoch)
        write_epoch(bad.select(*keys, "message"), quarantine_table, epoch)
        if follow:
            follow(read_epochs(spark, log_table, log_schema).where(F.col("epoch") == epoch).drop("epoch"), epoch)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", paths.checkpoint)
    return _start_with_state_partitions(spark, _trigger(writer, available_now, processing_time), state_partitions)


def _new_records(spark: SparkSession, source: str, schema: T.StructType, keys: tuple[str, ...], files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source).dropDuplicates(list(keys))


def start_uuid_insert_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    fields: list[VectorField],
    target_columns: list[str],
    paths: StreamPaths,
    *,
    keys: tuple[str, ...] = ("batch_id", "seq"),
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append arriving records once each under random UUIDs, which the write fixes; the rest as in :func:`start_insert_stream`."""
    cols = [c for c in target_columns if c != "id"]

    def apply(batch: DataFrame, epoch: int) -> None:
        good, bad = W.split_quarantine(batch, fields)
        write_epoch(good.select(F.expr("uuid()").alias("id"), *cols, *keys), paths.table(INSERT_LOG), epoch)
        write_epoch(bad.select(*keys, "message"), paths.table(QUARANTINE), epoch)

    stream = _new_records(spark, source, schema, keys, files_per_batch)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", paths.checkpoint)
    return _start_with_state_partitions(spark, _trigger(writer, available_now, processing_time), state_partitions)


def inserted_records(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Everything the insert stream has appended so far."""
    return read_epochs(spark, paths.table(INSERT_LOG), "id long").drop("epoch")


def grown_version(spark: SparkSession, base: Version, paths: StreamPaths) -> Version:
    """``base`` with everything that the insert stream has appended so far, and the id mark that it has reached."""
    marks = complete_attempts(spark, paths.table(MARKS))  # written after a micro-batch's rows
    if not marks:
        return base
    rows = complete_attempts(spark, paths.table(INSERT_LOG))
    top = read_epochs(spark, paths.table(MARKS), "mark long").agg(F.max("mark")).first()[0]
    return base.appended(*(rows[epoch] for epoch in sorted(marks)), mark=int(top))


# ---------------------------------------------------------------------------
# Deletes


def start_delete_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    products: DataFrame,
    paths: StreamPaths,
    *,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    id_col: str = "id",
) -> StreamingQuery:
    """Apply arriving delete requests to ``products`` (the version the stream started from).

    Each micro-batch logs its requests and adds the ids it deletes to a
    tombstone table; the current collection is ``products`` without the
    tombstoned ids (:func:`current_products`), and :func:`request_outcomes`
    gives every logged request its outcome.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Request ids are unique and the checkpoint hands every file over once, so
    # no cross-batch state is kept; repeats are dropped per micro-batch and when
    # the log is read.
    stream = reader.parquet(source)
    ids = products.select(F.col(id_col).alias("product_id"))

    def apply(batch: DataFrame, epoch: int) -> None:
        requests = batch.select("request_id", "product_id", "requested_at").dropDuplicates(["request_id"])
        write_epoch(requests, paths.table(REQUEST_LOG), epoch)
        existing = requests.where(F.col("product_id").isNotNull()).join(ids, "product_id", "left_semi")
        write_epoch(existing.select("product_id").distinct(), paths.table(TOMBSTONES), epoch)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", paths.checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def current_products(spark: SparkSession, products: DataFrame, paths: StreamPaths, *, id_col: str = "id") -> DataFrame:
    """``products`` without every id deleted by the stream so far."""
    gone = read_epochs(spark, paths.table(TOMBSTONES), "product_id long")
    return W.delete_ids(products, gone, "product_id", id_col=id_col)


def compact_products(
    spark: SparkSession, products: DataFrame, paths: StreamPaths, out_path: str, fields: list[VectorField]
) -> DataFrame:
    """Write the collection without the stream's deleted rows as a new version."""
    return W.write_version(current_products(spark, products, paths), out_path, fields)


def request_outcomes(spark: SparkSession, products: DataFrame, paths: StreamPaths, *, id_col: str = "id") -> DataFrame:
    """(request_id, product_id, outcome) for every request the stream has taken in.

    'invalid' for a null product id; 'not_found' when no product had the id;
    among the requests naming an existing id, the earliest by
    (requested_at, request_id) is 'deleted' and the others 'not_found'.  The
    outcome depends only on the requests, not on how they were split into
    micro-batches.
    """
    log = read_epochs(spark, paths.table(REQUEST_LOG), "request_id long, product_id long, requested_at timestamp")
    log = log.dropDuplicates(["request_id"])
    ids = products.select(F.col(id_col).alias("product_id"), F.lit(True).alias("_exists"))
    first = log.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.min(F.struct("requested_at", "request_id")).alias("_first")
    )
    joined = log.join(ids, "product_id", "left").join(first, "product_id", "left")
    outcome = (
        F.when(F.col("product_id").isNull(), F.lit("invalid"))
        .when(F.col("_exists").isNull(), F.lit("not_found"))
        .when(F.col("_first.request_id") == F.col("request_id"), F.lit("deleted"))
        .otherwise(F.lit("not_found"))
    )
    return joined.select("request_id", "product_id", outcome.alias("outcome"))


# ---------------------------------------------------------------------------
# Searches


def start_search_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    products: DataFrame,
    fields: list[VectorField],
    paths: StreamPaths,
    *,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Answer arriving search requests against ``products``; rejected requests go aside."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Query ids are unique and the checkpoint hands every file over once; a
    # repeated request is answered once per micro-batch and read back once.
    stream = reader.parquet(source)

    def apply(batch: DataFrame, epoch: int) -> None:
        answers, rejects = answer_requests(products, batch.dropDuplicates(["query_id"]), fields)
        write_epoch(answers, paths.table(ANSWERS), epoch)
        write_epoch(rejects, paths.table(REJECTS), epoch)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", paths.checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def answers(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every answered request, each from the first micro-batch that answered it."""
    rows = read_epochs(spark, paths.table(ANSWERS), "query_id long, rank int, id long, distance double")
    first = rows.groupBy("query_id").agg(F.min("epoch").alias("epoch"))
    return rows.join(first, ["query_id", "epoch"], "left_semi").drop("epoch")
