"""Spelling variants: words that differ by one letter from a word that is at least twice as common.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  That letter leaves the first or the second half of the word whole.
So the words are dealt out by either half, and each share gets a full-text index
(an FM-index) of its words, each ended by a mark.  A word is looked up letter by
letter: its first half exactly, then the rest with one error.  The matches so far
are an interval of the index's sorted suffixes, and each further letter narrows
it.  The search from the other end does the same with reversed words.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.llm.texts import pieces, stored
from quiver.runtime import ship_package

WORD = re.compile("[A-Za-zÀ-ÿ]+")  # all in Latin-1, so a letter is a byte
LEAST_LETTERS, LEAST_COUNT = 5, 3
SHARE_WORDS = 50_000  # words of one index, about
LOOKED_UP = 20_000  # words looked up at once


class SuffixIndex:
    """Sorted suffixes of many distinct words, searched from each word's end towards its start."""

    def __init__(self, words: list[bytes]) -> None:
        self.words = sorted(words)
        n_words = len(self.words)
        text = np.frombuffer(b"".join(w + b"\0" for w in self.words), np.uint8)
        ends = np.flatnonzero(text == 0)
        rank = text.astype(np.int64) + n_words
        rank[ends] = np.arange(n_words)  # every end mark has a rank of its own, so no suffix reaches into the next word
        width, size = 1, len(text)
        while True:
            after = np.append(rank[width:], np.zeros(min(width, size), np.int64))[:size]
            key = rank * (size + n_words + 256) + after
            order = np.argsort(key, kind="stable")
            changes = np.diff(key[order]) != 0
            rank = np.empty(size, np.int64)
            rank[order] = np.append(0, np.cumsum(changes))
            if changes.all():
                break
            width *= 2
        self.before = np.append(0, text[:-1])[order].astype(np.int64)  # the letter before each suffix; 0 at a word's start
        self.size = size + 1
        rows = np.argsort(self.before, kind="stable")
        self.places = self.before[rows] * self.size + rows
        self.letters = np.unique(self.before)[1:]

    def step(self, letters: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where the suffixes before ``row`` go when ``letters`` are put before them."""
        return np.searchsorted(self.places, letters * self.size + row)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (interval, letter) for the letters that stand before a suffix of the interval."""
        width = high - low
        wide = np.flatnonzero(width > len(self.letters))  # cheaper to try every letter
        narrow = np.flatnonzero(width <= len(self.letters))
        counts = width[narrow]
        rows = np.repeat(low[narrow] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        found = np.unique(np.repeat(narrow, counts) * 256 + self.before[rows])
        found = found[found % 256 > 0]
        tried = (wide[:, None] * 256 + self.letters).ravel()
        both = np.concatenate([found, tried])
        return both // 256, both % 256


def near_words(index: SuffixIndex, words: list[bytes]) -> Iterator[tuple[bytes, bytes, int]]:
    """(word, near word of the index, letters that both begin with) for all ``words``.

    The index holds reversed words.  Only near words are found that share the
    first ``(length - 1) // 2`` letters with the word, each once.
    """
    text = np.frombuffer(b"".join(words) + b"\0\0", np.uint8).astype(np.int64)
    size = np.fromiter(map(len, words), np.int64, len(words))
    first = np.cumsum(size) - size
    exact = (size - 1) // 2

    who, low, high = np.arange(len(words)), np.zeros(len(words), np.int64), np.full(len(words), len(index.words))
    open_ends = []

    def after_error(error: int, word: np.ndarray, following: int, low: np.ndarray, high: np.ndarray) -> None:
        open_ends.append((word, np.full(len(word), following), low, high, np.full(len(word), error)))

    for at in range(int(size.max(initial=0)) + 1):
        here = np.flatnonzero(at >= exact[who])
        if len(here):
            w, lo, hi = who[here], low[here], high[here]
            letter = np.where(at < size[w], text[first[w] + at], 0)
            following = np.where(at + 1 < size[w], text[first[w] + at + 1], 0)
            # of equal letters side by side, the last one counts as left out or put in
            gone = (letter > 0) & (letter != following)
            after_error(at, w[gone], at + 1, lo[gone], hi[gone])
            which, other = index.letters_before(lo, hi)
            new = other != letter[which]
            which, other = which[new], other[new]
            new_lo, new_hi = index.step(other, lo[which]), index.step(other, hi[which])
            found = new_hi > new_lo
            which, new_lo, new_hi = which[found], new_lo[found], new_hi[found]
            after_error(at, w[which], at, new_lo, new_hi)
            swapped = letter[which] > 0
            after_error(at, w[which][swapped], at + 1, new_lo[swapped], new_hi[swapped])
        more = at < size[who]
        who, low, high = who[more], low[more], high[more]
        letter = text[first[who] + at]
        low, high = index.step(letter, low), index.step(letter, high)
        alive = high > low
        who, low, high = who[alive], low[alive], high[alive]
        if not len(who):
            break

    who, at, low, high, error = map(np.concatenate, zip(*open_ends, strict=True)) if open_ends else [np.zeros(0, np.int64)] * 5
    while len(who):
        ended = at == size[who]
        letter = np.where(ended, 0, text[first[who] + at])
        low, high = index.step(letter, low), index.step(letter, high)
        for i in np.flatnonzero(ended & (high > low)):
            yield words[who[i]], index.words[low[i]][::-1], int(error[i])
        go_on = ~ended & (high > low)
        who, at, low, high, error = who[go_on], at[go_on] + 1, low[go_on], high[go_on], error[go_on]


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each ``word`` (A-Z lower-cased) stands in all texts (``n``): those of 5 letters or more that stand 3 times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                counts: Counter[bytes] = Counter()
                for said in part.column("text").to_pylist():
                    counts.update(WORD.findall(said or ""))
                lower: Counter[bytes] = Counter()
                for word, n in counts.items():
                    if len(word) >= LEAST_LETTERS:
                        lower[word.encode("latin-1").lower()] += n
                words = [w.decode("latin-1") for w in lower]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(lower.values(), pa.int64())], names=["word", "n"])

    ship_package(docs.sparkSession)
    found = docs.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def near_pairs(words: DataFrame, share_words: int = SHARE_WORDS) -> DataFrame:
    """All pairs (``word``, ``near``) of near words with the count of the latter (``near_n``), each way round, once.

    ``words`` has distinct words (``word``, ``n``) of two Latin-1 letters or more.
    A word is indexed in the share of its first half, and of its second half in
    the search from the end.  It is looked up in the shares that the halves of a
    word with one letter more or less may fall into.
    """
    ship_package(words.sparkSession)
    shares = 1 + words.count() // share_words
    sides = words.select("n", F.posexplode(F.array("word", F.reverse("word"))).alias("side", "text"))
    share = lambda half: F.pmod(F.xxhash64("side", F.substring("text", F.lit(1), half.cast("int"))), F.lit(shares))
    size = F.length("text")
    own = share(F.floor(size / 2))
    looked_up = F.array_distinct(F.array(share(F.floor((size - 1) / 2)), own, share(F.floor((size + 1) / 2))))
    dealt = sides.select("side", "text", "n", own.alias("own"), F.explode(looked_up).alias("share"))

    def search(share: pd.DataFrame) -> pd.DataFrame:
        text = [w.encode("latin-1") for w in share["text"]]
        backwards = bool(share["side"].iloc[0])
        indexed = (share["own"] == share["share"]).tolist()
        counts = {w: n for w, n, own in zip(text, share["n"].tolist(), indexed, strict=True) if own}
        out = []
        if counts:
            index = SuffixIndex([w[::-1] for w in counts])
            for start in range(0, len(text), LOOKED_UP):
                for word, near, common in near_words(index, text[start : start + LOOKED_UP]):
                    half = len(near) // 2
                    # a pair that shares both halves is left to the search from the start
                    if common >= half and not (backwards and len(os.path.commonprefix([word[::-1], near[::-1]])) >= half):
                        turned = (word[::-1], near[::-1]) if backwards else (word, near)
                        out.append((*(w.decode("latin-1") for w in turned), counts[near]))
        return pd.DataFrame(out, columns=["word", "near", "near_n"])

    return dealt.groupBy("side", "share").applyInPandas(search, "word string, near string, near_n bigint")


def last_forms(forms: DataFrame) -> DataFrame:
    """Each ``word`` with its ``root``: where the forms (``word``, ``form``) lead to in the end.

    Every round doubles the steps that a root is away, so few rounds do.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """The common words of all texts with the words that they are variants of.

    For each ``word`` of at least 5 letters that stands at least 3 times (``n``):
    the number of near words (``n_near``), its ``form`` (the most common near
    word, of equals the first in code-point order; null unless that one is at
    least twice as common) with its count (``form_n``), and the ``root`` to which
    the forms lead from word to word, the word itself if it has no form.  Null
    and empty texts have no words; an empty table gives none.
    """
    words = stored(word_counts(docs, text), "words")
    pairs = near_pairs(words)
    best = F.min(F.when(F.col("near").isNotNull(), F.struct(-F.col("near_n"), "near")))
    both = words.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("bigint").alias("near_n"))
    both = both.unionByName(pairs.withColumn("n", F.lit(None).cast("bigint")))
    found = both.groupBy("word").agg(F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("best"))
    form_n = -F.col("best")["col1"]
    common = form_n >= 2 * F.col("n")
    found = stored(found.select("word", F.when(common, F.col("best.near")).alias("form"), "n", "n_near", F.when(common, form_n).alias("form_n")), "forms")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
