import random
import re
from collections import Counter

from quiver.llm.spelling import near_pairs, spelling_variants
from tests.llm.rows import ODD, documents


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants(texts):
    """The same by comparing all words with each other."""
    runs = [r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = {w: n for w, n in Counter(r.translate(lower) for r in runs).items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abÀé", k=rng.randrange(4, 8))) for _ in range(300)]
    chain = ["colour", "color", "colr", "xcolour", "xcolours", "xcoloursy", "aaaaa", "aaaaaa", "aaaaaaa", "a" * 3000, "a" * 3001]
    texts = [*ODD, "Colour COLOUR ÉCOLE école ÉCOLE ÉCOLE école école × ÷÷÷÷÷ ÷÷÷÷÷ ÷÷÷÷÷"]
    texts += [" ".join(rng.choices(words, k=300)) for _ in range(20)]
    texts += [f"{w}, " * (3 << i % 6) for i, w in enumerate(chain)]
    found = {tuple(r) for r in spelling_variants(documents(spark, texts)).collect()}
    expected = variants(texts)
    assert found == expected
    assert any(root != form for _, form, root, *_ in expected if form)


def test_pairs_do_not_depend_on_the_shares(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abcd", k=rng.randrange(2, 9))) for _ in range(1500)}
    table = spark.createDataFrame([(w, i) for i, w in enumerate(sorted(words))], "word string, n bigint")
    one, many = (sorted(map(tuple, near_pairs(table, size).collect())) for size in (10_000, 40))
    assert one == many and len(set(one)) == len(one) > 1000
    assert {(a, b) for a, b, _ in one} == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_no_words(spark):
    assert spelling_variants(documents(spark, [None, "", "a b", "日本語"])).count() == 0
    assert spelling_variants(documents(spark, [])).count() == 0
