"""Exact deduplication by an exchange of compressed fingerprints.

Every task sends the sorted fingerprints of its texts to their owners, each of
which looks after one range of fingerprints.  The gaps between sorted
fingerprints are Golomb-Rice coded, about three bytes each.  An owner answers
with one bit per fingerprint: does another task hold it too?  Texts whose bit is
not set are single.  The others are shuffled and compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quiver.llm.texts import drop_copies, join_by_key, stored
from quiver.runtime import ship_package

FINGERPRINT_BITS = 40
RUN_TEXTS = 1 << 20  # fingerprints that are sorted and sent together
OWNED = 1 << 22  # fingerprints for each owner, about
LEAST_OWNERS = 128

WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def golomb_encode(values: np.ndarray, bits: int) -> tuple[int, bytes, bytes]:
    """Gaps between ascending values below 2**bits: remainder width, unary quotients, remainders."""
    gaps = np.diff(values, prepend=0)
    width = max(0, bits - len(values).bit_length())
    ends = np.cumsum((gaps >> width) + 1)
    unary = np.zeros(int(ends[-1]), np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(width)[None, :]) & 1
    return width, np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8)).tobytes()


def golomb_decode(count: int, width: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:count]
    rest = np.unpackbits(np.frombuffer(remainders, np.uint8), count=count * width).reshape(count, width).astype(np.int64)
    return np.cumsum((np.diff(ends, prepend=-1) - 1 << width) + (rest << np.arange(width)[None, :]).sum(axis=1))


MESSAGE = "run: bigint, owner: int, count: int, width: int, quotients: binary, remainders: binary, repeated: binary"


def _messages(run: int, fingerprints: np.ndarray, owner_bits: int):
    """A message to each owner: its fingerprints, and which of them the run itself holds more than once."""
    values, counts = np.unique(fingerprints, return_counts=True)
    range_bits = FINGERPRINT_BITS - owner_bits
    owners, starts = np.unique(values >> range_bits, return_index=True)
    for owner, start, end in zip(owners.tolist(), starts, [*starts[1:], len(values)]):
        own = values[start:end] & ((1 << range_bits) - 1)
        yield run, owner, len(own), *golomb_encode(own, range_bits), np.packbits(counts[start:end] > 1).tobytes()


def _answer(messages: pa.Table) -> pa.Table:
    """An owner's answers: for each run one bit per fingerprint, set when another run sent it too."""
    rows = messages.to_pylist()
    sent = [golomb_decode(r["count"], r["width"], r["quotients"], r["remainders"]) for r in rows]
    values, counts = np.unique(np.concatenate(sent), return_counts=True)
    common = values[counts > 1]
    found = [np.packbits(np.isin(s, common, assume_unique=True)).tobytes() for s in sent]
    return pa.table({"run": messages["run"], "owner": messages["owner"], "shared": pa.array(found, pa.binary())})


def exact_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after all white space (space, tab,
    line feed, vertical tab, form feed, carriage return) is deleted; a null text
    counts as empty.  Of equal texts the one with the most characters stays, then
    the one with the smallest id.  Of repeated rows with that same id and length
    one stays.  ``text_sha256`` is the digest of the text without white space.
    """
    spark = docs.sparkSession
    ship_package(spark)
    total = docs.count()
    owner_bits = max(LEAST_OWNERS, -(-total // OWNED)).bit_length()
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    bare = without_white_space(whole)
    fingerprint = F.shiftrightunsigned(F.xxhash64(bare), 64 - FINGERPRINT_BITS)
    prints = docs.select(
        F.col(f"`{key}`").alias("doc_id"), F.length(whole).alias("n_chars"), F.sha2(bare, 256).alias("text_sha256"), fingerprint.alias("fingerprint")
    )

    def send(batches):
        """Passes the rows on, numbered by run and place, and adds the run's messages."""
        run, place, held = TaskContext.get().partitionId() << 32, 0, []

        def close():
            columns = list(zip(*_messages(run, np.concatenate(held), owner_bits)))
            found = pa.table([pa.array(c, f.type) for c, f in zip(columns, message)], schema=message).to_struct_array().combine_chunks()
            return pa.RecordBatch.from_arrays([pa.nulls(len(found), row), found], names=["row", "message"])

        for batch in batches:
            n = batch.num_rows
            numbers = [pa.array(np.full(n, run)), pa.array(np.arange(place, place + n))]
            numbered = pa.StructArray.from_arrays([*batch.columns[:3], *numbers], fields=list(row))
            yield pa.RecordBatch.from_arrays([numbered, pa.nulls(n, pa.struct(message))], names=["row", "message"])
            held.append(batch.column(3).to_numpy())
            place += n
            if place >= RUN_TEXTS:
                yield close()
                run, place, held = run + 1, 0, []
        if held:
            yield close()

    id_type = prints.schema["doc_id"].dataType.simpleString()
    row_ddl = f"doc_id: {id_type}, n_chars: int, text_sha256: string, run: bigint, place: bigint"
    schema = StructType.fromDDL(f"row struct<{row_ddl}>, message struct<{MESSAGE}>")
    row, message = (to_arrow_schema(schema).field(c).type for c in ("row", "message"))
    message = pa.schema(list(message))
    sent = stored(prints.mapInArrow(send, schema), "fingerprints")
    rows = sent.where("row is not null").select("row.*")
    messages = sent.where("message is not null").select("message.*")
    answers = messages.groupBy("owner").applyInArrow(_answer, "run bigint, owner int, shared binary")
    range_bits = FINGERPRINT_BITS - owner_bits

    def suspects(batches):
        for batch in batches:
            for r in batch.to_pylist():
                values = golomb_decode(r["count"], r["width"], r["quotients"], r["remainders"])
                either = np.frombuffer(r["shared"], np.uint8) | np.frombuffer(r["repeated"], np.uint8)
                hit = np.unpackbits(either, count=r["count"]).astype(bool)
                yield pa.RecordBatch.from_arrays([pa.array(values[hit] + (r["owner"] << range_bits))], names=["fingerprint"])

    suspected = messages.join(answers, ["run", "owner"]).mapInArrow(suspects, "fingerprint bigint").distinct()
    texts = docs.select(bare.alias("bare")).withColumn("fingerprint", F.shiftrightunsigned(F.xxhash64("bare"), 64 - FINGERPRINT_BITS))
    # grouping by the text itself compares bytes; each task first counts its own copies, so a text leaves it once
    equal = texts.join(suspected, "fingerprint", "left_semi").groupBy("bare").count().where("count > 1")
    groups = equal.select(F.sha2("bare", 256).alias("text_sha256"), F.col("count").alias("size"))
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "run", "place")).alias("first")
    # every task first picks the best of its own copies
    stays = stored(rows.groupBy("text_sha256").agg(best).join(groups, "text_sha256"), "survivors")
    return join_by_key(rows, stays, "text_sha256", total).select(
        "doc_id",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce((F.col("run") == F.col("first.run")) & (F.col("place") == F.col("first.place")), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows that :func:`exact_copies` keeps, with their columns: one of each group, whatever their ids."""
    return drop_copies(docs, text, key, lambda rows: exact_copies(rows, key="place").where(~F.col("kept")).select(F.col("doc_id").alias("place")))
