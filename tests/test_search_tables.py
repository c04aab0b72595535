"""Table-scale exact search: the reference scenarios, brute force, and both execution plans."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quiver.operators import blocks


def brute_force(cands, queries, metric, k, exclude_self=False):
    out = {}
    for qid, q in queries:
        scored = []
        for cid, v in cands:
            if exclude_self and cid == qid:
                continue
            if v is None or len(v) != len(q) or not np.all(np.isfinite(v)):
                d = None
            else:
                a, b = np.array(v, dtype=float), np.array(q, dtype=float)
                if metric == "cosine":
                    na = np.linalg.norm(a)
                    d = None if na == 0 else 1 - a @ b / (na * np.linalg.norm(b))
                else:
                    d = float(np.linalg.norm(a - b))
            scored.append((d is None, d if d is not None else 0.0, cid))
        scored.sort()
        out[qid] = [c for _, _, c in scored[:k]]
    return out


def ranked_ids(df):
    got = {}
    for r in df.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["id"])
    return got


def test_euclidean_line_neighbours(spark):
    rows = [(i, [float(i + 1)] * 100) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, v array<double>")
    q = df.select(F.col("id").alias("query_id"), F.col("v").alias("vector"))
    res = ranked_ids(blocks.knn_search(df, q, vec_col="v", dim=100, metric="euclidean", k=3))
    for i in range(100):
        expected = {j for j in (i - 1, i, i + 1) if 0 <= j < 100}
        if i in (0, 99):
            assert expected <= set(res[i])
        else:
            assert set(res[i]) == expected


def test_cosine_rays_prefer_parallel_vectors(spark):
    rows = []
    for i in range(50):
        rows.append((2 * i, [float(i + 1)] * 100))
        rows.append((2 * i + 1, [float(i + 2)] + [float(i + 1)] * 99))
    df = spark.createDataFrame(rows, "id long, v array<double>")
    q = spark.createDataFrame([(i, [float(i + 1)] * 100) for i in range(50)], "query_id long, vector array<double>")
    res = ranked_ids(blocks.knn_search(df, q, vec_col="v", dim=100, metric="cosine", k=3))
    assert all(len(ids) == 3 and all(x % 2 == 0 for x in ids) for ids in res.values())


def test_filters_run_before_ranking(spark):
    cands = spark.createDataFrame(
        [(1, "str1", 7.0, [1.0, 0.2]), (2, "str2", 3.0, [0.1, 0.3])],
        "id long, category string, price double, v array<double>",
    )
    schema = "query_id long, vector array<double>, k int, category string, min_price double, max_price double"
    q = spark.createDataFrame(
        [(1, [1.1, 0.2], 1, None, None, None), (2, [1.1, 0.2], 1, "str2", None, None),
         (3, [1.1, 0.2], 1, None, None, 2.9), (4, [1.1, 0.2], 5, None, 8.0, 1.0)],
        schema,
    )
    res = ranked_ids(blocks.knn_search(cands, q, vec_col="v", dim=2, metric="euclidean", filtered=True))
    assert res == {1: [1], 2: [2]}


def test_k_above_rows_never_pads(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, None)], "id long, v array<double>")
    q = spark.createDataFrame([(7, [1.0, 1.0])], "query_id long, vector array<double>")
    res = blocks.knn_search(df, q, vec_col="v", dim=2, metric="cosine", k=10).collect()
    assert sorted(r["id"] for r in res) == [1, 2, 3]
    assert [r["distance"] for r in sorted(res, key=lambda r: r["rank"])][-1] is None
    res = blocks.knn_search(df, q, vec_col="v", dim=2, metric="cosine", k=10, include_invalid=False).collect()
    assert sorted(r["id"] for r in res) == [1, 2]


@pytest.mark.parametrize("metric", ["cosine", "euclidean"])
def test_broadcast_and_blocked_plans_agree_with_brute_force(spark, metric):
    rng = np.random.default_rng(5)
    cands = [(i, rng.normal(size=6).round(3).tolist()) for i in range(300)]
    cands += [(300, None), (301, [1.0] * 5), (302, [0.0] * 6), (303, [float("nan")] * 6)]
    cands += [(304, cands[10][1]), (305, cands[10][1])]  # equal-valued rows under other ids
    queries = [(1000 + i, rng.normal(size=6).round(3).tolist()) for i in range(40)] + [(2000, cands[10][1])]
    cdf = spark.createDataFrame(cands, "id long, v array<double>").repartition(5)
    qdf = spark.createDataFrame(queries, "query_id long, vector array<double>")
    expected = brute_force(cands, queries, metric, 7)
    wide = blocks.knn_search(cdf, qdf, vec_col="v", dim=6, metric=metric, k=7)
    narrow = blocks.knn_search(cdf, qdf, vec_col="v", dim=6, metric=metric, k=7, broadcast_bytes=64, block_rows=40)
    w, n = ranked_ids(wide), ranked_ids(narrow)
    assert w == n
    for qid, ids in expected.items():
        assert w[qid][: len(ids)] == ids or sorted(w[qid]) == sorted(ids)
    dw = {(r["query_id"], r["id"]): r["distance"] for r in wide.collect()}
    dn = {(r["query_id"], r["id"]): r["distance"] for r in narrow.collect()}
    assert dw == dn


def test_blocks_of_both_tables_meet_in_every_partition(spark):
    rng = np.random.default_rng(6)
    cdf = spark.createDataFrame([(i, rng.normal(size=4).tolist()) for i in range(400)], "id long, v array<double>")
    qdf = spark.createDataFrame([(i, rng.normal(size=4).tolist()) for i in range(60)], "query_id long, vector array<double>")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "7"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        blocked = blocks.knn_search(cdf, qdf, vec_col="v", dim=4, metric="cosine", k=5, broadcast_bytes=256, block_rows=50)
        assert ranked_ids(blocked) == ranked_ids(blocks.knn_search(cdf, qdf, vec_col="v", dim=4, metric="cosine", k=5))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@pytest.mark.parametrize("metric", ["cosine", "euclidean"])
def test_running_bounds_keep_exact_answers_over_many_batches(spark, metric):
    # Many small batches, ties, filters and a k above what the first batches hold.
    rng = np.random.default_rng(8)
    vectors = rng.integers(-2, 3, size=(900, 3)).astype(float)
    table = pa.table({
        "id": np.arange(900)[::-1], "v": pa.array(vectors.tolist(), pa.list_(pa.float64())),
        "category": pa.array(["a", "b", None] * 300), "price": pa.array(rng.integers(0, 9, 900).astype(float)),
    })
    asked = [(q, rng.normal(size=3).tolist(), int(k), c, lo, None) for q, (k, c, lo) in enumerate([(3, None, None), (70, "a", 2.0), (400, "b", None), (40, None, 8.0)])]
    names = ["query_id", "vector", "k", "category", "min_price", "max_price"]
    queries = pa.table({n: pa.array(col, t) for n, col, t in zip(names, zip(*asked), [pa.int64(), pa.list_(pa.float64()), pa.int32(), pa.string(), pa.float64(), pa.float64()])})
    qb = blocks.query_block_from_arrow(queries, 3, metric, None, True)
    found = pa.Table.from_batches(blocks.topk_stream(
        iter(table.to_batches(max_chunksize=50)), qb, vec_col="v", id_col="id", dim=3, metric=metric, include_invalid=True, exclude_self=False, filtered=True,
    )).to_pylist()
    rows = table.to_pylist()
    for q, vector, k, category, lo, _ in asked:
        fitting = [(r["id"], r["v"]) for r in rows if (category is None or r["category"] == category) and (lo is None or r["price"] >= lo)]
        exact = {i: d for i, d in distances(fitting, vector, metric)}
        got = [(r["id"], r["distance"]) for r in found if r["query_id"] == q]
        wanted = sorted((d is None, d or 0.0) for d in exact.values())[:k]
        assert len({i for i, _ in got}) == len(got) == len(wanted)
        assert np.allclose([d or 0.0 for _, d in got], [d for _, d in wanted])
        assert all((d is None) == (exact[i] is None) and (d is None or abs(d - exact[i]) < 1e-9) for i, d in got)


@pytest.mark.parametrize("metric", ["cosine", "euclidean"])
def test_searcher_is_only_asked_where_answers_may_lie(metric):
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(30, 6)) * 5
    vectors = centres[np.arange(3000) % 30] + rng.normal(size=(3000, 6)) * 0.2
    table = pa.table({"id": np.arange(3000), "v": pa.array(vectors.tolist(), pa.list_(pa.float64()))})
    queries = pa.table({"query_id": np.arange(30), "vector": pa.array(centres.tolist(), pa.list_(pa.float64()))})
    qb, seen = blocks.query_block_from_arrow(queries, 6, metric, 5, False), []

    def searcher(block, metric, q, k):
        seen.append(len(block))
        return [*blocks.exact_searcher(block, metric, q, k), -1, len(block)]

    options = dict(vec_col="v", id_col="id", dim=6, metric=metric, include_invalid=False, exclude_self=False, filtered=False)
    asked, plain = (
        pa.Table.from_batches(blocks.topk_stream(iter(table.to_batches(max_chunksize=500)), qb, searcher=s, **options)) for s in (searcher, None)
    )
    assert asked.equals(plain) and asked.num_rows == 150
    assert sum(seen) < 30 * 3000 / 4  # rows handed over, of all pairs


@pytest.mark.parametrize("metric", ["cosine", "euclidean"])
@pytest.mark.parametrize("filtered", [False, True])
def test_queries_meet_only_places_that_may_hold_their_nearest(monkeypatch, metric, filtered):
    rng, n, asked = np.random.default_rng(21), 6000, 300
    centres = rng.normal(size=(30, 6)) * 5
    vectors = centres[rng.integers(0, 30, n)] + rng.normal(size=(n, 6)) * 0.2
    vectors[:40] = vectors[40]  # ties
    vectors[50], vectors[51] = 0.0, 1e160
    table = pa.table({
        "id": rng.permutation(n), "v": pa.array([None if i % 97 == 0 else v for i, v in enumerate(vectors.tolist())]),
        "category": pa.array(["ab"[i % 2] for i in range(n)]), "price": pa.array(rng.integers(0, 9, n).astype(float)),
    })
    near = np.concatenate([centres[rng.integers(0, 30, asked - 2)] + rng.normal(size=(asked - 2, 6)) * 0.2, vectors[[40]], rng.normal(size=(1, 6)) * 1e3])
    queries = pa.table({
        "query_id": np.arange(asked), "vector": pa.array(near.tolist()), "k": pa.array(rng.integers(1, 12, asked), pa.int32()),
        "category": pa.array([[None, "a", "b"][i % 3] for i in range(asked)]), "min_price": pa.array([[None, 3.0][i % 2] for i in range(asked)]),
        "max_price": pa.nulls(asked, pa.float64()),
    })
    qb, met, compare = blocks.query_block_from_arrow(queries, 6, metric, None, filtered), [], blocks._compare

    def counted(c, qb, metric, best, include_invalid, exclude_self, rows=None):
        met.append(len(c.ids) * (qb.size if rows is None else len(rows)))
        compare(c, qb, metric, best, include_invalid, exclude_self, rows)

    options = dict(vec_col="v", id_col="id", dim=6, metric=metric, include_invalid=True, exclude_self=False, filtered=filtered)
    plain = pa.Table.from_batches(blocks.topk_stream(iter(table.to_batches(max_chunksize=1500)), qb, **options))
    monkeypatch.setattr(blocks, "_compare", counted)
    monkeypatch.setattr(blocks, "PARTED_PAIRS", 1, raising=False)
    monkeypatch.setattr(blocks, "MANY_QUERIES", 1, raising=False)
    parted = pa.Table.from_batches(blocks.topk_stream(iter(table.to_batches(max_chunksize=1500)), qb, **options))
    assert parted.equals(plain) and parted.num_rows == qb.k.sum()
    assert sum(met) < n * asked / 5, sum(met) / n / asked


def test_queries_meet_only_rows_about_their_filters(monkeypatch):
    rng, n = np.random.default_rng(3), 2000
    price = [None if i % 11 == 0 else float("nan") if i % 13 == 0 else float(p) for i, p in enumerate(rng.integers(0, 100, n))]
    vectors = [None if i % 17 == 0 else v for i, v in enumerate(rng.normal(size=(n, 4)).tolist())]
    category = [None if i % 7 == 0 else "abcdefgh"[i % 8] for i in range(n)]
    table = pa.table({"id": np.arange(n), "v": pa.array(vectors), "category": category, "price": pa.array(price, pa.float64())})
    bounds = [(None, None), (20.0, 30.0), (90.0, None), (None, 5.0), (60.0, 40.0), (0.0, float("inf"))]
    asked = [(c, *b) for c in (None, *"abcdefgh", "none") for b in bounds]
    queries = pa.table({
        "query_id": np.arange(len(asked)), "vector": pa.array(rng.normal(size=(len(asked), 4)).tolist()), "k": pa.array([30] * len(asked), pa.int32()),
        **{name: pa.array(column, kind) for name, column, kind in zip(("category", "min_price", "max_price"), zip(*asked), (pa.string(), pa.float64(), pa.float64()))},
    })
    options = dict(vec_col="v", id_col="id", dim=4, metric="cosine", include_invalid=True, exclude_self=False, filtered=True)
    qb, met, compare = blocks.query_block_from_arrow(queries, 4, "cosine", None, True), [], blocks._compare

    def counted(c, qb, metric, best, include_invalid, exclude_self, rows=None):
        met.append(len(c.ids) * (qb.size if rows is None else len(rows)))
        compare(c, qb, metric, best, include_invalid, exclude_self, rows)

    monkeypatch.setattr(blocks, "_compare", counted)
    monkeypatch.setattr(blocks, "PRICE_PAIRS", 1, raising=False)
    found = pa.Table.from_batches(blocks.topk_stream(iter(table.to_batches(max_chunksize=700)), qb, **options)).to_pylist()
    for q, (wanted, low, high) in enumerate(asked):
        fits = [
            i for i in range(n)
            if (wanted is None or category[i] == wanted) and (price[i] is not None or low is high is None)
            and (low is None or not price[i] < low) and (high is None or price[i] <= high)
        ]
        far = {i: np.inf if vectors[i] is None else 1 - np.dot(vectors[i], qb.Q[q]) / np.linalg.norm(vectors[i]) / qb.qnorm[q] for i in fits}
        assert [r["id"] for r in found if r["query_id"] == q] == sorted(fits, key=lambda i: (far[i], i))[:30]
    assert sum(met) < n * len(asked) / 6


def test_filtered_queries_meet_their_category_as_it_stood(monkeypatch):
    rng, n = np.random.default_rng(9), 600
    category, born = np.arange(n) % 6, rng.integers(0, 10, n)
    gone, vectors = born + rng.integers(1, 10, n), rng.normal(size=(n, 3))
    table = pa.table({
        "id": np.arange(n), "v": pa.array(vectors.tolist()), "category": pa.array([str(c) for c in category]),
        "price": pa.array([1.0] * n), "born": born, "gone": gone,
    })
    queries = pa.table({
        "query_id": np.arange(60), "vector": pa.array(rng.normal(size=(60, 3)).tolist()), "category": pa.array([str(i % 6) for i in range(60)]),
        "min_price": pa.nulls(60, pa.float64()), "max_price": pa.nulls(60, pa.float64()), "at": np.arange(60) // 6,
    })
    qb, met, compare = blocks.query_block_from_arrow(queries, 3, "euclidean", 4, True), [], blocks._compare
    monkeypatch.setattr(blocks, "_compare", lambda c, qb, *a: (met.append(len(c.ids) * (len(a[4]) if len(a) > 4 else qb.size)), compare(c, qb, *a)))
    options = dict(vec_col="v", id_col="id", dim=3, metric="euclidean", include_invalid=True, exclude_self=False, filtered=True)
    found = pa.Table.from_batches(blocks.topk_stream(iter(table.to_batches()), qb, **options)).to_pylist()
    for q in range(60):
        there = np.flatnonzero((category == q % 6) & (born <= q // 6) & (q // 6 < gone))
        nearest = there[np.argsort(np.linalg.norm(vectors[there] - qb.Q[q], axis=1))][:4]
        assert [r["id"] for r in found if r["query_id"] == q] == nearest.tolist()
    assert sum(met) == n * 60 / 6


def test_small_groups_with_many_queries_take_little_memory():
    rng, n = np.random.default_rng(2), 4000
    batch = pa.table({"id": np.arange(n), "v": pa.array(rng.normal(size=(n, 4)).tolist()), "cell": np.arange(n) // 10})
    queries = pa.table({"query_id": np.arange(2000), "vector": pa.array(rng.normal(size=(2000, 4)).tolist())})
    qb = blocks.query_block_from_arrow(queries, 4, "euclidean", 3, False)
    options = dict(vec_col="v", id_col="id", dim=4, metric="euclidean", include_invalid=False, exclude_self=False, filtered=False)
    everywhere = {cell: np.arange(2000) for cell in range(n // 10)}
    tracemalloc.start()
    grouped = pa.Table.from_batches(blocks.topk_stream(iter(batch.to_batches()), qb, group_col="cell", probes=lambda _: everywhere, **options))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert grouped.equals(pa.Table.from_batches(blocks.topk_stream(iter(batch.to_batches()), qb, **options)))
    assert peak < 150e6, peak  # the 8 million pairs at once would take 64 MB for each number kept of them


def distances(rows, q, metric):
    for i, v in rows:
        a, b = np.array(v), np.array(q)
        if metric == "euclidean":
            yield i, float(np.linalg.norm(a - b))
        else:
            yield i, (1 - a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) if a.any() else None)


def test_self_join_excludes_self_but_keeps_equal_copies(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (4, [0.7, 0.7])]
    df = spark.createDataFrame(rows, "id long, v array<double>")
    res = blocks.knn_search(
        df, blocks.self_queries(df, id_col="id", vec_col="v"), vec_col="v", dim=2, metric="cosine", k=1,
        exclude_self=True,
    )
    got = {r["query_id"]: (r["id"], r["distance"]) for r in res.collect()}
    assert got[1] == (2, 0.0) and got[2] == (1, 0.0)


def test_many_exact_copies_at_the_boundary(spark):
    # Forty copies of one vector tie exactly: the ten smallest ids must win.
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(100, 140)] + [(i, [3.0, -1.0, 0.5]) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, v array<double>").repartition(1)
    q = spark.createDataFrame([(1, [1.0, 2.0, 3.0])], "query_id long, vector array<double>")
    for metric in ("cosine", "euclidean"):
        res = blocks.knn_search(df, q, vec_col="v", dim=3, metric=metric, k=10).orderBy("rank").collect()
        assert [r["id"] for r in res] == list(range(100, 110))


def test_fillers_with_null_distance_obey_filters_and_order(spark):
    cands = spark.createDataFrame(
        [
            (1, "a", 5.0, [1.0, 0.0]),
            (2, "a", 5.0, None),
            (3, "b", 5.0, None),
            (4, "a", None, [0.0, 1.0]),
            (5, "a", float("nan"), [1.0, 1.0]),
            (6, "a", 5.0, [0.0, 0.0]),
        ],
        "id long, category string, price double, v array<double>",
    )
    schema = "query_id long, vector array<double>, k int, category string, min_price double, max_price double"
    q = spark.createDataFrame(
        [(1, [1.0, 0.0], 10, "a", None, None), (2, [1.0, 0.0], 10, "a", 1.0, None), (3, [1.0, 0.0], 2, "a", None, 9.0)],
        schema,
    )
    res = blocks.knn_search(cands, q, vec_col="v", dim=2, metric="cosine", filtered=True)
    got = {}
    for r in res.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["id"], r["distance"] is None))
    # Usable rows first by distance; then null distances by id; filters apply to both.
    assert got[1] == [(1, False), (5, False), (4, False), (2, True), (6, True)]
    # A NaN price passes a lower bound; a null price fails it.
    assert got[2] == [(1, False), (5, False), (2, True), (6, True)]
    # A NaN price fails an upper bound; k = 2 stops after two rows.
    assert got[3] == [(1, False), (2, True)]
