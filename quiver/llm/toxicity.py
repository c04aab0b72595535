"""Toxicity scores from a learnt lexicon, misspellings included.

The terms come from labelled texts: words that toxic texts hold far more often
than clean ones.  They form a trie.  A Levenshtein automaton walks the trie
together with each word, so that one pass over the letters finds every term
within one edit.  The pairs of trie nodes and edits that a prefix leads to are
kept as states, so most words end after a few look-ups.

Each hit is then seen in its context.  A pair of quotation marks around it, or
somebody else's words of report shortly before it ("she said", "the word"), mark
quotation, which counts apart from abuse.  Marks are paired over the whole text,
so what stands between two quotations is not quoted.  A logistic model weighs
the two sums.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.llm.texts import map_texts, stored

FIT_TEXTS = 10_000  # labelled texts of each class, about, that the model is fitted on
LEAST_TEXTS = 3  # toxic texts that must hold a term
LEAST_ODDS = 1.5  # log odds of a term, toxic against clean
LEAST_RATIO = 15.0  # of its likelihood ratio test
FUZZY_LENGTH = 5  # shorter terms must match exactly
WINDOW = 4  # words before a hit in which words of report count
STATES = 200_000  # the automaton's table starts anew beyond this

CLOSING = {'"': '"', "“": "”", "„": "“”", "«": "»", "»": "«"}  # of each opening mark
MARKS = '"“”„«»'
REPORT = frozenset(
    "said says say wrote writes called calls quote quoted quotes word term phrase "
    "sagte sagt schrieb nannte zitat wort dit écrit appelé citation mot dijo dice escribió llamó cita palabra".split()
)
SPEAKER = frozenset("i we ich wir je j nous yo nosotros".split())  # whose report is no quotation
ACCENTS = "".join(c for c in map(chr, range(0x300, 0x20000)) if unicodedata.category(c)[0] == "M")
# most words end before an ASCII character, which needs no search among the accents
TOKEN = re.compile(rf'["“”„«»]|\w+(?:(?=[^\x00-\u02ff])[{ACCENTS}]+\w*)*')


def tokens_of(text: bytes) -> list[str]:
    """Lower-cased words and quotation marks in order; combining accents belong to words, underscores do not."""
    return TOKEN.findall(unicodedata.normalize("NFC", text.decode().lower()).replace("_", " "))


def distinct_words(text: bytes) -> set[str]:
    return set(tokens_of(text)).difference(MARKS)


class FuzzyLexicon:
    """Finds the term within one edit of a word: a Levenshtein automaton intersected with the trie of terms."""

    def __init__(self, terms: dict[str, float]) -> None:
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.term_at: dict[int, str] = {}
        for term in sorted(terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.term_at[node] = term
        self.reset()

    def reset(self) -> None:
        self.steps: list[dict[str, int]] = [{}]  # state 0 is dead
        self.places: list[tuple] = [()]
        self.accepted: list[tuple[str, int] | None] = [None]
        self.numbers = {(): 0}
        self.begin = self.state({0: 0})

    def state(self, edits: dict[int, int]) -> int:
        """Number of the state with these trie nodes and edits so far; a skipped letter of a term is an edit."""
        for node, used in list(edits.items()):
            if used == 0:
                for child in self.children[node].values():
                    edits.setdefault(child, 1)
        key = tuple(sorted(edits.items()))
        if key not in self.numbers:
            self.numbers[key] = len(self.places)
            self.places.append(key)
            self.steps.append({})
            ends = [(used, self.term_at[node]) for node, used in key if node in self.term_at]
            ends = [(used, term) for used, term in ends if not used or len(term) >= FUZZY_LENGTH]
            best = min(ends, key=lambda e: (e[0], -self.terms[e[1]], e[1]), default=None)
            self.accepted.append(best and (best[1], best[0]))
        return self.numbers[key]

    def step(self, state: int, letter: str) -> int:
        edits: dict[int, int] = {}
        for node, used in self.places[state]:
            child = self.children[node].get(letter)
            if child is not None:
                edits[child] = min(used, edits.get(child, 1))
            if not used:
                edits.setdefault(node, 1)  # a letter too many
                for other in self.children[node].values():
                    edits.setdefault(other, 1)  # another letter
        after = self.state(edits) if edits else 0
        self.steps[state][letter] = after
        return after

    def find(self, word: str) -> tuple[str, int] | None:
        """The closest term and its edits (0 or 1), or None."""
        if len(self.places) > STATES:
            self.reset()
        state = self.begin
        for letter in word:
            after = self.steps[state].get(letter)
            state = self.step(state, letter) if after is None else after
            if not state:
                return None
        return self.accepted[state]


def quoted_places(tokens: list[str]) -> set[int]:
    """Places of the tokens that stand between an opening quotation mark and the mark that closes it."""
    places: set[int] = set()
    opened = None
    for i, token in enumerate(tokens):
        if opened is not None and token in CLOSING[tokens[opened]]:
            places.update(range(opened + 1, i))
            opened = None
        elif token in CLOSING and (opened is None or token == tokens[opened]):
            opened = i  # a mark that opens twice was not closed
    return places


def reported(tokens: list[str], place: int) -> bool:
    """Whether a word of report that is not the writer's own stands shortly before this place."""
    found = [i for i in range(max(0, place - WINDOW), place) if tokens[i] in REPORT]
    return any(SPEAKER.isdisjoint(tokens[max(0, i - 2) : i]) for i in found)


@dataclass
class ToxicityModel:
    terms: dict[str, float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.0, 0.0, 0.0, -3.0]))


class TextScorer:
    def __init__(self, model: ToxicityModel) -> None:
        self.model = model
        self.lexicon = FuzzyLexicon(model.terms)

    def features(self, text: bytes) -> list[float]:
        """Sums over the hits: abuse, quotation, abuse among misspelt terms, and abuse per word; then 1."""
        tokens = tokens_of(text)
        hits = {w: found for w in set(tokens) if (found := self.lexicon.find(w))}
        if not hits:
            return [0.0, 0.0, 0.0, 0.0, 1.0]
        abuse = quoted = misspelt = 0.0
        between = quoted_places(tokens)
        for i, token in enumerate(tokens):
            if token in hits:
                term, edits = hits[token]
                if i in between or reported(tokens, i):
                    quoted += self.model.terms[term]
                elif edits:
                    misspelt += self.model.terms[term]
                else:
                    abuse += self.model.terms[term]
        return [np.log1p(abuse), np.log1p(quoted), np.log1p(misspelt), np.log1p(100 * abuse / (len(tokens) + 20)), 1.0]

    def score(self, texts: list[bytes]) -> np.ndarray:
        x = np.array([self.features(t) for t in texts])
        return 1 / (1 + np.exp(-np.clip(x @ self.model.weights, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a logistic model with a small ridge penalty, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + 0.1 * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        change = np.linalg.solve(curve, slope)
        w -= change
        if np.abs(change).max() < 1e-6:
            break
    return w


def learn_terms(sample: DataFrame) -> dict[str, float]:
    """Words that toxic texts hold more often than clean ones, by a likelihood ratio test, with their log odds."""
    sizes = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic_texts, clean_texts = (sizes[0] or 0) + 1.0, (sizes[1] or 0) + 1.0

    def words():
        return lambda texts: (pa.array([sorted(distinct_words(t)) for t in texts], pa.list_(pa.string())),)

    held = map_texts(sample, words, "words array<string>", ("toxic",)).select("row.toxic", F.explode("words").alias("word"))
    found = held.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).where(F.col("t") >= LEAST_TEXTS)
    odds = F.log((F.col("t") + 0.5) / toxic_texts) - F.log((F.col("c") + 0.5) / clean_texts)
    share = (F.col("t") + F.col("c")) / (toxic_texts + clean_texts)
    part = lambda n, texts: F.when(n > 0, n * F.log(n / (share * texts))).otherwise(0.0)
    ratio = 2 * (part(F.col("t"), toxic_texts) + part(F.col("c"), clean_texts))
    ranked = found.select("word", odds.alias("odds"), ratio.alias("ratio")).where((F.col("odds") >= LEAST_ODDS) & (F.col("ratio") >= LEAST_RATIO))
    return {r["word"]: r["odds"] for r in ranked.collect()}  # at most as many as the sample has words


def fit_toxicity(docs: DataFrame, labels: DataFrame, texts: int = FIT_TEXTS) -> ToxicityModel:
    """Learn the terms and their weights from about ``texts`` labelled texts per class.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1, others are
    passed over).  The texts are chosen by a hash of their id.  Copies of a text
    count once, as toxic if any of them is.  The weights are fitted on hits of terms that were learnt from
    the other half of the texts.  If a class has no texts, the model knows no terms.
    """
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel()
    share = {toxic: min(1.0, texts / n) for toxic, n in counts.items()}
    rate = F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]) * float(1 << 30)
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < rate)
    # at most about 2 * texts rows of two numbers
    chosen = docs.select("doc_id", "text").dropna().join(F.broadcast(drawn), "doc_id")
    texts_once = chosen.groupBy("text").agg(F.max("toxic").alias("toxic"))
    sample = stored(texts_once.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2))), "toxicity")
    rows = []
    for half in (0, 1):
        other = ToxicityModel(learn_terms(sample.where(F.col("half") != half)))

        def features(model=other):
            scorer = TextScorer(model)
            return lambda found: (pa.array([scorer.features(t) for t in found], pa.list_(pa.float64())),)

        hits = map_texts(sample.where(F.col("half") == half), features, "x array<double>", ("toxic",))
        rows += hits.select("row.toxic", "x").collect()
    model = ToxicityModel(learn_terms(sample))
    if len({r["toxic"] for r in rows}) == 2:
        rows.sort(key=lambda r: (r["x"], r["toxic"]))
        x, y = np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows], float)
        model.weights = fit_logistic(x, y, np.where(y == 1, 1 / share[1], 1 / share[0]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep=("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` in a struct ``row``, then ``score``: the probability that the text is toxic.

    One row comes out per row that goes in, repeated rows included.  Null and
    empty texts get the score of a text without hits.
    """

    def start():
        scorer = TextScorer(model)
        return lambda texts: (pa.array(scorer.score(texts)),)

    return map_texts(docs, start, "score double", keep, text)
