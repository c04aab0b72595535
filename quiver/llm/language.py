"""Language identification by a small convolutional network over bytes.

A text is cut into windows of 256 bytes.  Filters of widths 2, 3 and 4 run over
each window, the largest value of each filter is kept, and a softmax layer turns
them into one probability per language.  A text's probabilities are the means
over all its windows, weighted by their bytes.

The network is trained in NumPy on windows of labelled texts, then applied to
whole texts in the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.llm.texts import map_texts

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
SAMPLE_TEXTS = 2000  # labelled texts for each language, about, that the network is trained on
WINDOWS_PER_TEXT = 4
UNKNOWN = "und"
LEAST_CERTAIN = 0.5  # probability of a language that fits a window

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def has_letter(text: bytes) -> bool:
    """Whether any character is a letter; fractions and circled digits are none."""
    return any(map(str.isalpha, text.decode()))


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, padded with zero bytes, and the number of windows of each text (at least one)."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts], np.int64)
    padded = b"".join(t.translate(LOWER).ljust(int(n) * WINDOW, b"\0") for t, n in zip(texts, counts))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), counts


@dataclass
class ByteNetwork:
    languages: list[str]
    filters: list[np.ndarray]  # for each width: (width, 256, FILTERS)
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """The largest value of each filter in each window.

        A filter's value is a sum of one table entry per byte.  Entries of two
        neighbouring bytes are summed beforehand, which halves the look-ups.
        """
        columns = np.ascontiguousarray(windows.T).astype(np.int32)
        pairs = columns[:-1] * 256 + columns[1:]
        out = []
        for table in self.filters:
            width = len(table)
            steps = [
                (k, (table[k][:, None, :] + table[k + 1][None, :, :]).reshape(-1, FILTERS)) for k in range(0, width - 1, 2)
            ]
            best = np.full((len(windows), FILTERS), -np.inf, np.float32)
            for i in range(WINDOW - width + 1):
                value = steps[0][1][pairs[i]]
                for k, both in steps[1:]:
                    value += both[pairs[i + k]]
                if width % 2:
                    value += table[-1][columns[i + width - 1]]
                np.maximum(best, value, out=best)
            out.append(best)
        return np.maximum(np.concatenate(out, axis=1) + self.bias, 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.pooled(windows[i : i + 4096]) for i in range(0, len(windows), 4096)]
        return softmax(np.concatenate(parts) @ self.dense + self.offset)

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its probability; texts without letters are of unknown language, at 0."""
        windows, counts = windows_of(texts)
        starts = np.cumsum(counts) - counts
        weight = np.count_nonzero(windows, axis=1)[:, None] + 1e-6
        mean = np.add.reduceat(self.probabilities(windows) * weight, starts) / np.add.reduceat(weight, starts)
        best = mean.argmax(axis=1)
        written = np.array([has_letter(t) for t in texts], bool)
        named = [self.languages[b] if known else UNKNOWN for b, known in zip(best, written)]
        return named, np.where(written, mean[np.arange(len(texts)), best], 0.0)

    def clearest(self, texts: list[bytes]) -> np.ndarray:
        """For each text the largest probability that a language has in one of its windows."""
        windows, counts = windows_of(texts)
        return np.maximum.reduceat(self.probabilities(windows).max(axis=1), np.cumsum(counts) - counts)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6, batch: int = 128) -> ByteNetwork:
    """Fit the network by Adam on the cross-entropy of single windows."""
    rng = np.random.default_rng(0)
    sizes = [(w, 256, FILTERS) for w in WIDTHS]
    net = ByteNetwork(
        languages,
        [rng.normal(0, 0.3, s).astype(np.float32) for s in sizes],
        np.zeros(len(WIDTHS) * FILTERS, np.float32),
        rng.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    weights = [*net.filters, net.bias, net.dense, net.offset]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for begin in range(0, len(order), batch):
            rows = order[begin : begin + batch]
            x = windows[rows].astype(np.int64)
            values, places = [], []
            for table in net.filters:
                n = WINDOW - len(table) + 1
                value = sum(table[k][x[:, k : k + n]] for k in range(len(table)))
                places.append(value.argmax(axis=1))
                values.append(value.max(axis=1))
            hidden = np.maximum(np.concatenate(values, axis=1) + net.bias, 0)
            error = softmax(hidden @ net.dense + net.offset)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = (error @ net.dense.T) * (hidden > 0)
            slopes = []
            for j, (table, place) in enumerate(zip(net.filters, places)):
                slope = np.zeros_like(table)
                part = back[:, j * FILTERS : (j + 1) * FILTERS]
                for k in range(len(table)):
                    seen = np.take_along_axis(x, place + k, axis=1)
                    np.add.at(slope[k], (seen, np.arange(FILTERS)[None, :]), part)
                slopes.append(slope)
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for w, g, m, s in zip(weights, slopes, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= (rate * m / (np.sqrt(s) + 1e-8)).astype(np.float32)
    return net


def fit_languages(labelled: DataFrame, text: str = "text", label: str = "lang", texts: int = SAMPLE_TEXTS) -> ByteNetwork | None:
    """Train on about ``texts`` labelled texts of each language, chosen by a hash of the text.

    Copies of a text count once.  Rows without text or label are passed over.  Without any labelled row there
    is nothing to learn, and the result is None.
    """
    known = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{label}`").alias("label")).dropna()
    counts = {r["label"]: r["count"] for r in known.groupBy("label").agg(F.countDistinct(F.xxhash64("text")).alias("count")).collect()}  # a row for each language
    if not counts:
        return None
    share = F.create_map(*chain.from_iterable((F.lit(k), F.lit(min(1.0, texts / n))) for k, n in counts.items()))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("label")] * float(1 << 30)

    def start():
        def work(found):
            out = []
            for t in found:
                windows, _ = windows_of([t])
                rng = np.random.default_rng(len(t))
                out.append([w.tobytes() for w in windows[rng.permutation(len(windows))[:WINDOWS_PER_TEXT]]])
            return (pa.array(out, pa.list_(pa.binary())),)

        return work

    rows = map_texts(known.where(drawn).distinct(), start, "windows array<binary>", ("label",)).select("row.label", "windows").collect()
    languages = sorted(counts)
    pairs = sorted((w, languages.index(r["label"])) for r in rows for w in r["windows"])
    if not pairs:
        return None
    windows = np.frombuffer(b"".join(bytes(w) for w, _ in pairs), np.uint8).reshape(-1, WINDOW)
    return train(windows, np.array([label for _, label in pairs]), languages)


def predict_languages(docs: DataFrame, network: ByteNetwork | None, keep=("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` in a struct ``row``, then ``lang_pred`` and its probability ``score``.

    One row comes out per row that goes in, repeated rows included.  Null and
    empty texts, texts without letters, and all texts when there is no network
    are of language ``und`` at score 0.
    """

    def start():
        def work(texts):
            named, score = network.predict(texts) if network else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
            return pa.array(named, pa.string()), pa.array(score.astype(np.float64))

        return work

    return map_texts(docs, start, "lang_pred string, score double", keep, text)


def drop_unknown_languages(docs: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """The documents with letters in which a learnt language fits some window, with their columns.

    A language fits a window when its probability there is ``LEAST_CERTAIN`` or
    more, so that long texts in several languages stay.  Without a network there
    is nothing to compare with, and all documents with letters stay.
    """

    def start():
        def work(texts):
            known = np.array([has_letter(t) for t in texts], bool)
            if network:
                known &= network.clearest(texts) >= LEAST_CERTAIN
            return (pa.array(known),)

        return work

    return map_texts(docs, start, "known boolean", tuple(docs.columns), text).where("known").select("row.*")
