"""Property: the blocked exact search gives the brute-force answer under any partitioning."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quiver.operators import blocks
from tests.test_search_tables import brute_force, ranked_ids


@settings(max_examples=6, deadline=None)
@given(
    seed=st.integers(0, 10_000),
    n=st.integers(1, 60),
    parts=st.integers(1, 7),
    k=st.integers(1, 12),
    metric=st.sampled_from(["cosine", "euclidean"]),
)
def test_any_partitioning_same_answer(spark, seed, n, parts, k, metric):
    rng = np.random.default_rng(seed)
    # Few distinct values, so exact ties between different ids are common.
    cands = [(i, rng.integers(-2, 3, size=3).astype(float).tolist()) for i in range(n)]
    queries = [(1000 + j, rng.integers(-2, 3, size=3).astype(float).tolist()) for j in range(5)]
    queries = [q for q in queries if any(q[1])]
    if not queries:
        return
    cdf = spark.createDataFrame(cands, "id long, v array<double>").repartition(parts)
    qdf = spark.createDataFrame(queries, "query_id long, vector array<double>")
    got = ranked_ids(blocks.knn_search(cdf, qdf, vec_col="v", dim=3, metric=metric, k=k))
    expected = brute_force(cands, queries, metric, k)
    assert {q: sorted(v) for q, v in got.items()} == {q: sorted(v) for q, v in expected.items()}
