import re

import pytest

from quiver.llm.decontamination import drop_contaminated, find_benchmark_passages
from tests.llm.rows import ODD, by_id, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BENCHMARK = [("a", prose(30, 21)), ("b", "Short one, here"), ("c", prose(12, 22)), ("d", None), ("e", "..."), ("10", prose(30, 21)), (None, "É9"), ("on", "on " * 20)]
PASSAGE = prose(30, 21).split()
TEXTS = ODD + [
    "x " + " ".join(PASSAGE[3:13]) + " y",
    "x " + " ".join(PASSAGE[3:12]) + " y",
    "the SHORT one-here it is. short one\nhere",
    " ".join(PASSAGE) + " " + prose(12, 22),
    prose(5000, 23) + ", ".join(PASSAGE[:20]) + prose(3000, 24) + " é9",
    "é9 É9",
    " ".join(PASSAGE[:15] + prose(12, 22).split()[:11] + PASSAGE[2:]),
    "on " * 50,
]


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def longest(text):
    """Matches that no word more could join at either end, by comparing all pairs of places."""
    words, found = split(text), set()
    for item, item_text in BENCHMARK:
        own = split(item_text)
        stands = {}
        for j, word in enumerate(own):
            stands.setdefault(word, []).append(j)
        for i, word in enumerate(words):
            for j in stands.get(word, []):
                if i == 0 or j == 0 or words[i - 1] != own[j - 1]:
                    n = 0
                    while i + n < len(words) and j + n < len(own) and words[i + n] == own[j + n]:
                        n += 1
                    if n >= min(10, len(own)):
                        found.add((i, i + n, item or "null"))
    return found


def brute(text):
    words, hit, items = split(text), set(), set()
    joined = [tuple(words[i : i + 10]) for i in range(len(words))]
    for item, item_text in BENCHMARK:
        own = split(item_text)
        n = min(10, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i, following in enumerate(joined):
            if following[:n] in windows:
                hit.update(range(i, i + n))
                items.add(str(item) if item else "null")
    return len(words), len(hit), sorted(items)


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_hits_equal_brute_force(spark, block_bytes):
    benchmark = spark.createDataFrame(BENCHMARK, "item_id string, text string")
    found = by_id(find_benchmark_passages(documents(spark, TEXTS), benchmark, block_bytes=block_bytes).select("row.*", "n_words", "hits", "matches", "items"))
    for i, text in enumerate(TEXTS):
        r = found[i]
        assert {tuple(m) for m in r["matches"]} == longest(text)
        assert (r["n_words"], sum(m["end"] - m["start"] for m in r["hits"]), r["items"]) == brute(text)
    kept = drop_contaminated(documents(spark, TEXTS), benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, t in enumerate(TEXTS) if not brute(t)[2]]


def test_empty_tables(spark):
    benchmark = spark.createDataFrame(BENCHMARK, "item_id string, text string")
    docs = documents(spark, ["some text"])
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert find_benchmark_passages(docs, benchmark.limit(0)).first()["items"] == []
    assert drop_contaminated(docs.union(docs), benchmark).count() == 2
