"""Secret scans: credentials found by their form and by their entropy.

Three patterns find credentials that show themselves by a name or a fixed
form.  Besides them, every long run of key characters is a candidate.  A window
slides over it and the Shannon entropy of the window's characters is kept by
counts that change by one character in and one out per step.  The windows whose
entropy is as high as random text of their character class (hex digits, letters
and digits, base64) make up a span.  Public parts, such as UUIDs, time stamps and
words, are cut out beforehand, and an allow list suppresses spans that look
random but are public.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from quiver.llm.texts import map_texts

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("(?<![0-9a-f])[0-9a-f]{24,}")
LEAST_VALUE, LEAST_ACCESS = 6, 20

WINDOW = 20
CANDIDATE = re.compile("(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW)

# Character classes, narrowest first, with the least entropy in bits of a window that counts as random.
# About 99 % of random windows of each class reach it.
CLASSES = (
    (frozenset("0123456789"), math.inf),  # plain numbers are no secrets
    (frozenset("0123456789abcdefABCDEF"), 2.9),
    (frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"), math.inf),  # words, not keys
    (frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 3.6),
    (frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"), 3.6),
)

# Public parts of a candidate.  What stands between them is searched by itself.
PUBLIC = re.compile(
    r"""
    (?<![A-Za-z0-9+])
    (?: [0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}    # UUID
    | \d{4}-\d\d-\d\d([T_-]\d+(-\d+)*)?Z?                    # time stamp
    | [A-Z]?[a-z]{3,}+ | [A-Z]{3,}+                           # word
    )
    (?![A-Za-z0-9+])
    """,
    re.VERBOSE,
)

# Spans of high entropy that are public all the same.
ALLOWED = re.compile(
    r"""
    [a-z]++([_/=+-]++[a-z]++)*+\d*+                 # words joined by dashes or slashes
    | .*(example|sample|placeholder|xxxx|0123456789|abcdefgh).*
    """,
    re.VERBOSE | re.IGNORECASE,
)

_TERM = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


# For each key character, the classes that it is not in.
_OUTSIDE = {c: tuple(k for k, (members, _) in enumerate(CLASSES) if c not in members) for c in CLASSES[-1][0]}


def random_windows(text: str, window: int = WINDOW) -> tuple[int, int] | None:
    """Start and end of the stretch covered by windows of high entropy, or None.

    The threshold of a window is that of the narrowest character class that
    holds it, whatever stands around it.  Entropy is log2(w) - sum(n log2 n) / w
    over the counts n in the window, so that each step changes two terms of the
    sum.
    """
    if len(text) < window or not _OUTSIDE.keys() >= set(text):
        return None
    most = [(math.log2(window) - least) * window + 1e-9 for _, least in CLASSES]
    loosest = max(most)
    latest = [-1] * len(CLASSES)  # place of the last character outside each class
    counts = dict.fromkeys(text, 0)
    total, first, last = 0.0, None, None
    for i, new in enumerate(text):
        for k in _OUTSIDE[new]:
            latest[k] = i
        n = counts[new]
        total += _TERM[n + 1] - _TERM[n]
        counts[new] = n + 1
        if i >= window - 1:
            begin = i - window + 1
            if total <= loosest and total <= next(m for m, place in zip(most, latest) if place < begin):
                first, last = begin if first is None else first, i + 1
            old = text[begin]
            n = counts[old]
            total += _TERM[n - 1] - _TERM[n]
            counts[old] = n - 1
    return None if first is None else (first, last)


def random_spans(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch of high entropy between the public parts of the candidates."""
    for m in CANDIDATE.finditer(text):
        begin = m.start()
        for stop, after in [*(p.span() for p in PUBLIC.finditer(text, *m.span())), (m.end(), m.end())]:
            part = text[begin:stop]
            if stop < m.end():
                part = part.rstrip("_-")
            if begin > m.start():  # what joins a word to a key is not part of the key
                begin, part = begin + len(part) - len(part.lstrip("_=-")), part.lstrip("_=-")
            if span := random_windows(part):
                yield begin + span[0], begin + span[1]
            begin = after


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret, in code points, by start and then kind.

    Spans of kind ``entropy`` that meet a span of a named kind are left out.
    """
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    found.sort()
    reach, k, free = 0, 0, []
    for start, end in random_spans(text):
        if not ALLOWED.fullmatch(text, start, end):
            while k < len(found) and found[k][0] < end:
                reach, k = max(reach, found[k][1]), k + 1
            if reach <= start:
                free.append((start, end, "entropy"))
    return sorted(found + free, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_secrets(docs: DataFrame, keep=("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` in a struct ``row``, and ``secrets``: array of (start, end, kind) by start.

    One row comes out per row that goes in, repeated rows included.  Null and
    empty texts have an empty array.
    """
    item = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    def start():
        def work(texts):
            found = [[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t.decode())] for t in texts]
            return (pa.array(found, pa.list_(item)),)

        return work

    return map_texts(docs, start, "secrets array<struct<start: int, end: int, kind: string>>", keep, text)
