"""Token ids of a corpus in binary files, in the order of the documents.

A file is a row of blocks that can each be read alone:

    header     five little-endian 32-bit numbers: MAGIC, documents, ids, distinct ids, data bytes
    documents  a byte per document that tells whether it has an id, the ids (64 bits), the lengths (64 bits)
    ranking    the distinct token ids of the block, most frequent first, coded as below
    ids        the rank of every token id

Numbers are coded with one to four bytes each.  Their lengths stand apart from
them, two bits each, in control bytes of four.  A reader looks the lengths of a
control byte up in a table, adds them up to the places of the numbers, and takes
all numbers of a block at once.  As ranks follow frequency, most take one byte.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quiver.llm.texts import pieces, stored
from quiver.runtime import ship_package
from quiver.sources.collections import fresh_path

TOKENIZER_FILE = "word_bpe_49k.json"
TABLE_WORDS = 800_000  # a worker's table of words starts anew beyond this many

MAGIC = 0x53444954  # "TIDS"
HEADER = struct.Struct("<5I")

# The byte lengths of the four numbers that a control byte stands for.
LENGTHS = np.array([[1 + (control >> shift & 3) for shift in (0, 2, 4, 6)] for control in range(256)], np.uint8)
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)

# A letter or digit and the ASCII punctuation after it are always tokens apart.
WORD_END = r"([A-Za-z0-9À-ÖØ-öø-ÿ])([!-/:-@\[-`{-~])"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def code_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    sizes = 1 + (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    data = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]
    fours = np.ones(-(-len(numbers) // 4) * 4, np.uint8)
    fours[: len(numbers)] = sizes
    return ((fours.reshape(-1, 4) - 1) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8).tobytes(), data.tobytes()


def decode_numbers(count: int, control: bytes, data: bytes) -> np.ndarray:
    """The ``count`` numbers that :func:`code_numbers` coded."""
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    padded = np.frombuffer(data + bytes(4), np.uint8)
    numbers = padded[starts].astype(np.uint32)
    for k in (1, 2, 3):
        numbers |= padded[starts + k].astype(np.uint32) << np.uint32(8 * k)
    return numbers & MASKS[sizes]


class WordTokens:
    """Encodes texts as the tokenizer does, each distinct word once.

    That needs a tokenizer that drops white space and lets no token cross it.
    """

    def __init__(self, model: bytes) -> None:
        self.tokenizer = Tokenizer.from_buffer(model)
        if self.encode("two words, here\n") != sum(map(self.encode, ["two", "words", ",", "here"]), []):
            raise ValueError("the tokenizer does not encode words by themselves")
        self.special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.table: dict[str, bytes] = {}

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def look_up(self, words: list[str]) -> list[bytes]:
        if len(self.table) > TABLE_WORDS:
            self.table.clear()
        new = [w for w in words if w not in self.table]
        for word, tokens in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.table[word] = np.array(tokens.ids, np.uint32).tobytes()
        return [self.table[w] for w in words]

    def __call__(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, ``end`` after each text, and how many ids each text has."""
        if self.special and pc.any(pc.match_substring_regex(texts, self.special)).as_py():
            words = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32), texts)  # whole texts
        else:
            words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, WORD_END, r"\1 \2"))
        distinct = words.flatten().dictionary_encode()
        known = self.look_up(distinct.dictionary.to_pylist())
        known.append(np.uint32(end).tobytes())
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        first = np.cumsum(sizes) - sizes
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        order = np.insert(distinct.indices.to_numpy(), bounds[1:], len(known) - 1)
        counts = sizes[order]
        ends = np.cumsum(counts)
        places = np.repeat(first[order] - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)
        text_ends = ends[bounds[1:] + np.arange(len(texts))]
        return np.frombuffer(b"".join(known), np.uint32)[places], np.diff(text_ends, prepend=0)


@lru_cache(maxsize=1)
def word_tokens(model: bytes) -> WordTokens:
    """Kept by a worker from task to task, with the words that it has met."""
    return WordTokens(model)


def block(keys: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """One block of a file: documents ``keys`` with ``lengths`` of the ``ids`` each."""
    counts = np.bincount(ids)
    ranking = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype(np.uint32)
    rank = np.zeros(len(counts), np.uint32)
    rank[ranking] = np.arange(len(ranking), dtype=np.uint32)
    coded = [part for numbers in (ranking, rank[ids]) for part in code_numbers(numbers)]
    names = [
        pc.is_valid(keys).to_numpy(zero_copy_only=False).astype(np.uint8).tobytes(),
        pc.fill_null(keys, 0).to_numpy().astype("<i8").tobytes(),
        lengths.astype("<i8").tobytes(),
    ]
    return HEADER.pack(MAGIC, len(keys), len(ids), len(ranking), len(coded[1])) + b"".join(names + coded[:2]) + struct.pack("<I", len(coded[3])) + b"".join(coded[2:])


def read_blocks(stream) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, token ids and lengths of each block of a file."""

    def take(size: int) -> bytes:
        data = stream.read(size)
        if len(data) < size:
            raise EOFError("the file ends within a block")
        return data

    while head := stream.read(HEADER.size):
        magic, docs, count, distinct, size = HEADER.unpack(head)
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        named, keys, lengths = take(docs), np.frombuffer(take(8 * docs), "<i8"), np.frombuffer(take(8 * docs), "<i8")
        ranking = decode_numbers(distinct, take(-(-distinct // 4)), take(size))
        (size,) = struct.unpack("<I", take(4))
        ids = ranking[decode_numbers(count, take(-(-count // 4)), take(size))]
        yield [k if n else None for k, n in zip(keys.tolist(), named, strict=True)], ids, lengths


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the token ids of every text, ``end`` after each; returns a row (``shard``, ``file``, ``ids``) per file.

    Files and the documents in them ascend by ``key``, an integer.  Documents
    without one come first; those that share one stand in the order of a hash of
    their texts.  A null text counts as empty and has the end id alone.  An empty
    table gives no files.  Only files of tasks that succeeded are returned.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, "rb") as file:
        model = file.read()
    whole = docs.select(F.col(f"`{key}`").cast("bigint").alias("key"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    order = ["key", F.xxhash64("text")]  # the hash also spreads the rows of a key that very many share

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, out, total = TaskContext.get(), None, 0
        tokens = word_tokens(model)
        for batch in batches:
            for part in pieces(batch):
                if out is None:
                    name = f"{folder}/part-{context.partitionId():05d}-{context.taskAttemptId()}.ids"
                    store, path = _store(name)
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(path)
                ids, lengths = tokens(part.column("text"), end)
                out.write(block(part.column("key"), ids, lengths))
                total += len(ids)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"shard": pa.array([context.partitionId()], pa.int32()), "file": [name], "ids": pa.array([total], pa.int64())})

    # partitions of a range shuffle are numbered in the order of their keys
    ordered = whole.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.mapInArrow(write, "shard int, file string, ids bigint"), "token-files")


def read_token_files(files: DataFrame, ids: bool = True) -> DataFrame:
    """Every document of the files: its ``key``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and ``ids``.

    The checksum is taken over the ids as little-endian unsigned 32-bit numbers.
    With ``ids=False`` the ids are read and summed up but returned as null.
    """
    ship_package(files.sparkSession)
    before = F.coalesce(F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))  # a row per file
    placed = files.select("file", before.alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _store(row["file"])
                start = row["start"]
                with store.open_input_stream(path) as stream:
                    for keys, tokens, lengths in read_blocks(stream):
                        ends = np.cumsum(lengths)
                        raw = memoryview(tokens.astype("<u4").tobytes())
                        sums = [zlib.crc32(raw[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                        offsets = pa.array(np.append(0, ends), pa.int32())
                        lists = pa.ListArray.from_arrays(offsets, pa.array(tokens.astype(np.int32))) if ids else pa.nulls(len(keys), pa.list_(pa.int32()))
                        columns = [pa.array(keys, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64()), lists]
                        yield pa.RecordBatch.from_arrays(columns, names=["key", "start", "n_tokens", "ids_crc32", "ids"])
                        start += len(tokens)

    # a task for each file, few bytes though the table of their names has
    return placed.repartitionByRange(max(1, files.count()), "file").mapInArrow(read, "key bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids array<int>")


def token_folder(spark: SparkSession) -> str:
    """A new folder for token files in the shared folder."""
    return fresh_path(spark, "tokens")
