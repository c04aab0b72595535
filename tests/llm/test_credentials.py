"""All credentials in these tests are made up."""

import math
import random
import re
import string
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from quiver.llm.credentials import WINDOW, find_secrets, random_windows, scan_secrets
from tests.llm.rows import ODD, by_id, documents


def kinds(text):
    return [(text[a:b], kind) for a, b, kind in find_secrets(text)]


def test_named_kinds():
    assert kinds('é Api-Key: x, API_KEY = "abc123", passwd:12345 toKen=a.b-c/d') == [('API_KEY = "abc123', "assign"), ("toKen=a.b-c/d", "assign")]
    assert kinds("AKIA" + "Q" * 15 + " xAKIA" + "Z9" * 8 + "a") == [("AKIA" + "Z9" * 8, "access")]
    assert kinds("0" * 23 + " " + "ab0" * 8 + "g" + "F" * 30) == [("ab0" * 8, "hex")]
    assert kinds("\u017fecret=abcdefg paſsword=abcdefg") == []  # only A-Z have another case


def test_random_strings_are_found_and_public_ones_are_not():
    assert [k for _, k in kinds("key 9fQz7LpW2xRk8VbN4mTc1YhD end")] == ["entropy"]
    assert kinds("id 123e4567-e89b-12d3-a456-426614174000 and internationalization-of-names/path/to/some/file") == []
    assert kinds("12345678901234567890123 " + "xyz1" * 20) == []
    assert kinds("secret=9fQz7LpW2xRk8VbN4mTc1YhD")[0][1] == "assign" and len(kinds("secret=9fQz7LpW2xRk8VbN4mTc1YhD")) == 1


def least_entropy(window):
    """The least entropy that counts as random among strings of the same characters."""
    if re.fullmatch("[0-9]+|[A-Za-z]+", window) and not re.fullmatch("[0-9A-Fa-f]+", window) or window.isdigit():
        return math.inf
    return 2.9 if re.fullmatch("[0-9A-Fa-f]+", window) else 3.6


def test_public_parts_hide_no_key_beside_them():
    key = "9fQz7LpW2xRk8VbN4mTc1YhD"
    for before in ("sample_key=", "2026-01-01_", "2026-01-01T12-30-00Z-", "Example-", "id-123e4567-e89b-12d3-a456-426614174000-"):
        assert kinds(before + key) == kinds(key + "_sample")[:1] == [(key, "entropy")]
    assert kinds("9fQz7LpW2xRkEXAMPLE8VbN4mTc1YhD 2026-01-01_12-30-00-000000 at/2026-01-01/123e4567-e89b-12d3-a456-426614174000") == []


@given(st.text(alphabet="abcXYZ019+/", min_size=0, max_size=80) | st.text(alphabet="0123456789abcdefG_", max_size=80))
def test_incremental_entropy_equals_that_of_each_window(text):
    high = []
    for i in range(len(text) - WINDOW + 1):
        window = text[i : i + WINDOW]
        if -sum(n / WINDOW * math.log2(n / WINDOW) for n in Counter(window).values()) >= least_entropy(window) - 1e-10:
            high.append(i)
    assert random_windows(text) == ((high[0], high[-1] + WINDOW) if high else None)


def test_nearly_all_random_keys_are_found_whatever_stands_before_them():
    rng = random.Random(0)
    base64 = string.ascii_letters + string.digits + "+/"
    for before, characters, length in [("", base64, 20), ("KEY_", "0123456789ABCDEF", 32), ("x", "0123456789ABCDEF", 32)]:
        keys = ["".join(rng.choices(characters, k=length)) for _ in range(1000)]
        assert sum(bool(find_secrets(before + key)) for key in keys) > 930


def test_odd_rows(spark):
    docs = documents(spark, [*ODD, "token = abcdefgh"])
    found = by_id(scan_secrets(docs.union(docs)).select("row.doc_id", "secrets"))
    assert [i for i, r in found.items() if r["secrets"]] == [len(ODD)]
    assert scan_secrets(docs.limit(0)).count() == 0
