import random
from itertools import combinations

import numpy as np
import xxhash

from quiver.llm import nearcopies
from quiver.llm.components import connected_components
from tests.llm.rows import ODD, by_id, documents, prose


def plain_simhash(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\f\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(pairs, nodes):
    root = {n: n for n in nodes}

    def up(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((up(a), up(b)))
        root[b] = a
    return {n: up(n) for n in nodes}


def test_near_copies_equal_brute_force(spark):
    base = prose(300, 5).split()
    copies = []
    for i in range(60):
        words = list(base)
        words[i * 5] = "changed"
        copies.append(" ".join(words))
    texts = [*ODD, *copies, *(prose(40, s) for s in range(40)), "one two", "ONE\ntwo"]
    prints = [plain_simhash(t) for t in texts]
    near = [(i, j) for i, j in combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = components(near, range(len(texts)))
    found = by_id(nearcopies.near_copies(documents(spark, texts)))
    assert {i: int(r["fingerprint"], 16) for i, r in found.items()} == dict(enumerate(prints))
    assert {i: r["component_id"] for i, r in found.items()} == expected
    kept = nearcopies.drop_near_copies(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_links_of_random_and_crowded_fingerprints(spark, monkeypatch):
    """Fingerprints around a few centres, in files so small that they are split into blocks."""
    monkeypatch.setattr(nearcopies, "FILE_ROWS", 50)
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(5)]
    prints = {rng.getrandbits(64) for _ in range(500)}
    prints |= {rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(8))) for _ in range(600)}
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")
    found = {r["node"]: r["component"] for r in connected_components(nearcopies.near_links(nodes)).collect()}
    unsigned = {p: p % 2**64 for p in signed}
    near = [(a, b) for a, b in combinations(signed, 2) if (unsigned[a] ^ unsigned[b]).bit_count() <= 4]
    assert {p: found.get(p, p) for p in signed} == components(near, signed)


def test_every_near_pair_agrees_under_a_mask():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**63, 500).astype(np.uint64)
    for times in (1, 10**4, 10**7):
        masks = nearcopies.search_masks(lambda count: count(prints) * times, 4)
        for _ in range(2000):
            changed = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
            assert any(not changed & m for m in masks)


def test_statistics_cover_all_fingerprints(spark):
    prints = np.random.default_rng(4).integers(-(2**63), 2**63, 3000)
    nodes = spark.createDataFrame([(int(p),) for p in prints], "fingerprint bigint").repartition(5)
    assert (nearcopies.summed(nodes, nearcopies.bit_counts) == nearcopies.bit_counts(prints.view(np.uint64))).all()
    pairs = nearcopies.summed(nodes, lambda p: nearcopies.distance_counts(p, [[0, 1], list(range(64))])).reshape(2, 65)
    assert pairs[0, 3:].sum() == 0 and pairs[0].sum() == pairs[1].sum() >= 3000 * (nearcopies.PARTNERS - 1)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(201), 0), 500: 500, 501: 500}


def test_empty_table_and_repeated_rows(spark):
    docs = documents(spark, [prose(50)])
    assert nearcopies.near_copies(docs.limit(0)).count() == 0
    assert [r["component_id"] for r in nearcopies.near_copies(docs.union(docs)).collect()] == [0, 0]
