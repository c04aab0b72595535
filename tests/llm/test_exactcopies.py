import hashlib
import re

import numpy as np
import pytest

from quiver.llm.exactcopies import drop_exact_copies, exact_copies, golomb_decode, golomb_encode
from quiver.llm.nearcopies import drop_near_copies
from tests.llm.rows import ODD, by_id, documents, prose


def test_groups_equal_brute_force(spark):
    texts = [*ODD, "a b", "ab", "a  b", "a\xa0b", "a\u2003b", *[prose(50, 9)] * 40, prose(50, 9) + " ", *(prose(20, s) for s in range(50))]
    bare = [re.sub("[\x20\x09-\x0d]", "", t or "") for t in texts]
    found = by_id(exact_copies(documents(spark, texts)))
    assert len(found) == len(texts)
    for i, text in enumerate(bare):
        group = [j for j, other in enumerate(bare) if other == text]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert tuple(found[i]) == (i, keep, len(group), i == keep, digest)
    kept = drop_exact_copies(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, r in found.items() if r["kept"])
    assert kept.columns == documents(spark, []).columns


def test_one_of_repeated_rows_stays(spark):
    docs = documents(spark, ["same"])
    rows = exact_copies(docs.union(docs)).collect()
    assert sorted(r["kept"] for r in rows) == [False, True] and {r["group_size"] for r in rows} == {2}
    assert exact_copies(docs.limit(0)).count() == 0


def test_golomb_code_round_trip():
    rng = np.random.default_rng(0)
    for bits in (8, 33, 40):
        for n in (1, 2, 100, 5000):
            values = np.unique(rng.integers(0, 1 << bits, n))
            assert (golomb_decode(len(values), *golomb_encode(values, bits)) == values).all()
    dense = np.unique(rng.integers(0, 1 << 33, 100_000))
    assert sum(map(len, golomb_encode(dense, 33)[1:])) < 2.5 * len(dense)


@pytest.mark.parametrize("drop", [drop_exact_copies, drop_near_copies])
def test_one_row_of_each_group_stays_whatever_the_ids(spark, drop):
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(1, a), (1, a), (2, a), (2, b), (None, b), (None, c), (None, c)]
    kept = drop(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [(1, a), (2, b), (None, c)]
