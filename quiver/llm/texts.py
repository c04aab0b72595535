"""Running a function over every text of a table, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiver.runtime import ship_package
from quiver.sources.collections import fresh_path

PIECE_BYTES = 4 << 20  # texts handed over at once; a longer text comes alone

HOT_KEYS = 1000  # a key that more than one in so many rows hold is joined by broadcast

# Lower-cases A-Z and turns every other ASCII character that is no digit or letter into a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters of a UTF-8 text."""
    return text.translate(WORD_BYTES).split()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes the table to the shared folder and reads it again, so that a lost executor costs no earlier work."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_by_key(rows: DataFrame, table: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` (``total`` in all) with the columns of ``table``, which has one row per ``key``; null where it has none.

    The column ``size`` of ``table`` tells how many rows hold the key.  The few
    keys of very many rows are broadcast, so that no task gets all rows of a key.
    """
    found = F.struct(*[c for c in table.columns if c != key])
    hot = table.where(F.col("size") * HOT_KEYS > total).select(key, found.alias("hot"))  # fewer than HOT_KEYS rows
    # rows that found their key already are dealt out by a number that no other row of the table has
    part = F.when(F.col("hot").isNull(), -1).otherwise(F.monotonically_increasing_id())
    dealt = rows.join(F.broadcast(hot), key, "left").withColumn("part", part)
    rest = table.select(key, F.lit(-1).cast("bigint").alias("part"), found.alias("found"))
    both = F.coalesce("hot", "found")
    return dealt.join(rest, [key, "part"], "left").select(*rows.columns, *[both[c].alias(c) for c in table.columns if c != key])


def carried(columns: Iterable[str]):
    """The named columns as one struct, so that no name can clash with a new column."""
    return F.struct(*[F.col(f"`{c}`").alias(c) for c in columns])


def drop_copies(docs: DataFrame, text: str, key: str, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` without those whose ``place`` is in the table that ``find`` returns.

    ``find`` gets a table of ``text`` and ``place``.  A place belongs to one row
    only, even if rows share an id or have none.  Places are ordered by the id
    in ``key``, those without an id last.
    """
    place = F.struct(F.col(f"`{key}`").isNull().alias("unnamed"), F.col(f"`{key}`").alias("id"), F.monotonically_increasing_id().alias("number"))
    # stored, as rows could get other numbers when they are read again
    rows = stored(docs.select(carried(docs.columns).alias("row"), place.alias("place")), "numbered")
    dropped = find(rows.select(F.col(f"row.`{text}`").alias("text"), "place")).select(F.col("place.number").alias("number"))
    return rows.withColumn("number", F.col("place.number")).join(dropped, "number", "left_anti").select("row.*")


def pieces(batch: pa.RecordBatch, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts (column ``text``) add up to ``limit`` bytes, or hold a single row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(
    docs: DataFrame,
    start: Callable[[], Callable[[list[bytes]], Sequence[pa.Array]]],
    fields: str,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """One row per input row: struct ``row`` with the columns ``keep``, then the new ``fields``.

    ``start`` runs once per task and returns the function that turns a list of
    UTF-8 texts into one Arrow array per field.  A null text counts as empty.
    """
    ship_package(docs.sparkSession)
    frame = docs.select(carried(keep).alias("row"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    new = T.StructType.fromDDL(fields)
    schema = T.StructType([frame.schema["row"], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in pieces(batch):
                texts = part.column("text").cast(pa.binary()).to_pylist()
                yield pa.RecordBatch.from_arrays([part.column("row"), *work(texts)], names=schema.names)

    return frame.mapInArrow(run, schema)
