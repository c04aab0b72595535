"""Benchmark decontamination with suffix arrays of the training text.

The training text is cut into shards.  Each shard gets a suffix array: the
places of its words, ordered by the words that follow.  Every suffix of every
benchmark item is looked up in it by binary search, column by column, which
gives the range of all places where the suffix's first words stand verbatim.
From each place where the words before differ, the match is followed to its last
common word.  So every longest verbatim match is found once, with its item.

Words that no benchmark item contains end every match.  So a place whose next
words hold one sooner than the shortest window is left out of the array.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.llm.texts import map_texts, stored, words_of

WINDOW = 10
BLOCK_BYTES = 32 << 20  # benchmark text that is looked up in one pass over the documents

SPANS = "array<struct<start: int, end: int>>"
MATCHES = "array<struct<start: int, end: int, item_id: string>>"

ITEM_END = -1  # stands between benchmark items; documents have a zero there


class BenchmarkWindows:
    """The windows of a block of benchmark items: ``window`` consecutive words, or a whole shorter item."""

    def __init__(self, items: list[tuple[str, bytes]], window: int) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self.item_ids = [item_id for item_id, _ in items]
        parts, sizes = [np.array([ITEM_END])], []
        for _, text in items:
            parts.append(np.array([*(self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)), ITEM_END]))
            sizes.append(len(parts[-1]) - 1)
        self.words = np.concatenate(parts)
        self.ends = np.cumsum(np.array(sizes, np.int64) + 1)  # of each item in ``words``
        self.bits = max(1, len(self.vocabulary).bit_length())
        self.packed = max(1, 62 // self.bits)  # words in one sort column
        self.window = window
        left = np.repeat(self.ends, np.array(sizes, np.int64) + 1) - np.arange(len(self.words) - 1) - 1  # words from the next place to its item's end
        size = np.repeat(np.array(sizes, np.int64), np.array(sizes, np.int64) + 1)
        # for each length: its windows in order, as sort columns, and the places where each stands
        self.by_length = {}
        for length in np.unique(np.minimum(size[size > 0], window)).tolist():
            places = 1 + np.flatnonzero((np.minimum(size, window) == length) & (left >= length))
            columns = [self.column(self.words, places, first, length) for first in range(0, length, self.packed)]
            order = np.lexsort(columns[::-1])
            columns = [c[order] for c in columns]
            first = np.flatnonzero(np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0)))
            self.by_length[length] = ([c[first] for c in columns], np.split(places[order], first[1:]))

    def column(self, words: np.ndarray, starts: np.ndarray, first: int, length: int) -> np.ndarray:
        """The words from ``first`` on, as many as fit, packed into one number that orders like the words."""
        key = np.zeros(len(starts), np.int64)
        for k in range(first, min(first + self.packed, length)):
            key = key << self.bits | words[starts + k]
        return key

    def matches(self, words: np.ndarray):
        """Yields (places, length, places in the items) for each window that stands in the shard; ``words`` are vocabulary ids."""
        if not self.by_length:
            return
        ends = np.flatnonzero(words == 0)
        run = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(words))
        places = np.flatnonzero(run >= min(self.by_length))
        padded = np.concatenate([words, np.zeros(self.window, np.int64)])
        columns = [self.column(padded, places, first, self.window) for first in range(0, self.window, self.packed)]
        order = np.lexsort(columns[::-1])
        suffixes, columns = places[order], [c[order] for c in columns]
        for length, (windows, stands) in self.by_length.items():
            low, high = np.zeros(len(stands), np.int64), np.full(len(stands), len(suffixes), np.int64)
            for c, first in enumerate(range(0, length, self.packed)):
                # a window may end within a column, which then orders by its leading words
                spare = min(self.packed, self.window - first) - min(self.packed, length - first)
                column, key = columns[c] >> (spare * self.bits), windows[c]
                low, high = bisect(column, key, low, high, False), bisect(column, key, low, high, True)
            for w in np.flatnonzero(high > low):
                yield suffixes[low[w] : high[w]], length, stands[w]

    def items_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, places, side="right")

    def starts(self, words: np.ndarray, places: np.ndarray, stands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a place in the shard and one in the items where a match starts: the words before them differ."""
        before, item_before = np.where(places > 0, words[places - 1], 0), self.words[stands - 1]
        pairs = []
        for word in np.unique(item_before):
            here, there = places[before != word], stands[item_before == word]
            pairs.append((np.repeat(here, len(there)), np.tile(there, len(here))))
        return tuple(np.concatenate(p) for p in zip(*pairs))

    def lengths(self, words: np.ndarray, places: np.ndarray, stands: np.ndarray, known: np.ndarray) -> np.ndarray:
        """How many words are the same from each pair of places on, if ``known`` words are."""
        length, open_ = known.copy(), np.arange(len(places))
        while open_.size:
            same = words[places[open_] + length[open_]] == self.words[stands[open_] + length[open_]]
            open_ = open_[same]
            length[open_] += 1
        return length


def bisect(column: np.ndarray, keys: np.ndarray, low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
    """For each key its first place (or the place after its last) in column[low:high], by binary search for all keys at once."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        right = column[middle] <= keys[open_] if after else column[middle] < keys[open_]
        low[open_[right]], high[open_[~right]] = middle[right] + 1, middle[~right]
    return low


def spans_of(hit: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0)).tolist()
    return [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]


def _search(docs: DataFrame, windows: BenchmarkWindows, keep, text: str) -> DataFrame:
    def start():
        known = windows.vocabulary.get

        def work(texts):
            # one shard: the documents' words, each document followed by a zero
            lengths, parts = [], []
            for t in texts:
                found = words_of(t)
                lengths.append(len(found))
                parts.append(np.fromiter((known(w, 0) for w in found), np.int64, len(found)))
                parts.append(np.zeros(1, np.int64))
            shard = np.concatenate(parts)
            ends = np.cumsum(np.array(lengths) + 1)
            marks, items = np.zeros(len(shard) + 1, np.int64), [set() for _ in texts]
            begun = []
            for places, length, stands in windows.matches(shard):
                np.add.at(marks, places, 1)
                np.add.at(marks, places + length, -1)
                owners = np.unique(windows.items_at(stands)).tolist()
                for d in np.unique(np.searchsorted(ends, places, side="right")):
                    items[d].update(owners)
                here, there = windows.starts(shard, places, stands)
                begun.append((here, there, np.full(len(here), length)))
            matches = [set() for _ in texts]
            if begun:
                here, there, least = (np.concatenate(b) for b in zip(*begun))
                length = windows.lengths(shard, here, there, least)
                inside = np.searchsorted(ends, here, side="right")
                start = here - (ends - np.array(lengths) - 1)[inside]
                for d, first, last, item in zip(*(x.tolist() for x in (inside, start, start + length, windows.items_at(there)))):
                    matches[d].add((first, last, windows.item_ids[item]))
            hit = np.cumsum(marks)[:-1] > 0
            spans = [spans_of(hit[end - n - 1 : end - 1]) if i else [] for end, n, i in zip(ends, lengths, items)]
            longest = [[dict(zip(("start", "end", "item_id"), m)) for m in sorted(found)] for found in matches]
            names = [sorted({windows.item_ids[i] for i in found}) for found in items]
            span = [("start", pa.int32()), ("end", pa.int32())]
            return (
                pa.array(lengths, pa.int64()),
                pa.array(spans, pa.list_(pa.struct(span))),
                pa.array(longest, pa.list_(pa.struct([*span, ("item_id", pa.string())]))),
                pa.array(names, pa.list_(pa.string())),
            )

        return work

    return map_texts(docs, start, f"n_words bigint, hits {SPANS}, matches {MATCHES}, items array<string>", keep, text)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, keep=("doc_id",), text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Where documents repeat benchmark items: the columns ``keep`` in a struct ``row``, then

    ``n_words``, ``hits`` (spans of all words that lie in a benchmark window, by
    start, joined where they touch), ``matches`` (the longest verbatim matches,
    by start, each with the id of its item) and ``items`` (ids of the items
    whose windows occur, sorted as strings).

    One row comes out per row that goes in, repeated rows included.  Null and
    empty texts have no words and no matches; benchmark items without words match
    nothing; a null item id reads ``null``.  The benchmark is looked up in blocks
    of bounded size, each in a pass over the documents.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    result = None
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        found = BenchmarkWindows([(r["item_id"], r["text"].encode()) for r in rows], window)
        if result is None:
            more = () if blocks == 1 or text in keep else (text,)
            result = _search(docs, found, (*keep, *more), text)
        else:
            before = result.select("row.*", F.struct("hits", "matches", "items").alias("_before"))
            again = _search(before, found, before.columns, text)
            joined = [F.concat(f"row._before.{c}", c).alias(c) for c in ("hits", "matches", "items")]
            result = again.select(F.struct(*[f"row.{c}" for c in before.columns[:-1]]).alias("row"), "n_words", *joined)
        if blocks > 1:
            result = stored(result, "passages")
    if blocks > 1:
        result = result.select(
            F.struct(*[f"row.{c}" for c in keep]).alias("row"),
            "n_words",
            F.pandas_udf(merge_spans, SPANS)(F.array_sort("hits")).alias("hits"),
            F.array_sort(F.array_distinct("matches")).alias("matches"),
            F.array_sort(F.array_distinct("items")).alias("items"),
        )
    return result


def merge_spans(spans: pd.Series) -> pd.Series:
    """Joins overlapping and touching spans, which come by start."""
    out = []
    for row in spans:
        merged: list[dict] = []
        for s in row:
            if merged and s["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], s["end"])
            else:
                merged.append({"start": s["start"], "end": s["end"]})
        out.append(merged)
    return pd.Series(out)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents without any benchmark passage, with their columns as they were."""
    found = find_benchmark_passages(docs, benchmark, tuple(docs.columns), text)
    return found.where(F.size("items") == 0).select("row.*")
