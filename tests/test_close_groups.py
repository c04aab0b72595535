"""Groups of close vectors equal those found by comparing all rows, however they are dealt out."""

import numpy as np
import pytest

from quiver.operators.closegroups import _pivots, close_groups, first_close, in_cells, linking_pairs
from quiver.operators.components import connected_components


def groups(ids, X, limit):
    """(id, smallest id of its group, size) by walking over all close pairs."""
    norm = np.linalg.norm(X, axis=1)
    close = 1 - X @ X.T / norm[:, None] / norm <= limit
    group = {}
    for start in range(len(ids)):
        todo, seen = [start], {start}
        while todo:
            for other in np.flatnonzero(close[todo.pop()]).tolist():
                if other not in seen:
                    seen.add(other)
                    todo.append(other)
        group[ids[start]] = (min(ids[i] for i in seen), len(seen))
    return group


@pytest.mark.parametrize("pivots,block_rows", [(1, 10_000), (12, 50)])
def test_groups_equal_brute_force(spark, pivots, block_rows):
    rng = np.random.default_rng(11)
    line = np.stack([[np.cos(a), np.sin(a), 0.1] for a in np.arange(0, 1.2, 0.02)])  # a long chain
    clump = rng.normal(size=3) + 0.01 * rng.normal(size=(250, 3))
    X = np.concatenate([line, clump, rng.normal(size=(300, 3)), np.repeat(rng.normal(size=(1, 3)), 80, axis=0), [clump[0] * 7]])
    ids = rng.permutation(len(X)).tolist()
    rows = [(i, x.tolist()) for i, x in zip(ids, X, strict=True)] + [(9000, None), (9001, [0.0, 0.0, 0.0]), (9002, [1.0])]
    df = spark.createDataFrame(rows, "id long, v array<double>").repartition(4)
    found = close_groups(df, vec_col="v", dim=3, limit=0.0004, pivots=pivots, block_rows=block_rows)
    assert {r["id"]: (r["group_id"], r["group_size"]) for r in found.collect()} == groups(ids, X, 0.0004)
    assert found.count() == len(X)


def test_few_links_connect_a_clump():
    X = np.ones((1000, 4)) + np.random.default_rng(1).normal(scale=1e-4, size=(1000, 4))
    a, b = linking_pairs(np.arange(1000), X, 0.01)
    assert len(a) == len(b) == 999


def test_only_pairs_across_the_mask_count():
    X = np.array([[1.0, 0.0], [1.0, 0.001], [0.0, 1.0], [0.001, 1.0], [1.0, 0.002]])
    a, b = linking_pairs(np.arange(5), X, 0.01, np.array([True, True, True, False, False]))
    assert sorted(zip(a.tolist(), b.tolist(), strict=True)) == [(1, 0), (3, 2), (4, 0)]
    assert len(linking_pairs(np.arange(2), X[:2], 0.01, np.array([True, True]))[0]) == 0


def test_rows_of_a_clump_stay_in_one_cell(spark):
    rng = np.random.default_rng(4)
    centres = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    X = np.repeat(centres, 50, axis=0) + 0.03 * rng.normal(size=(1500, 30))
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(X)], "id long, v array<double>")
    P = _pivots(df, "v", 30, 30)
    assert in_cells(df, P, vec_col="v", dim=30, reach=0.2).count() == 1500


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 200)] + [(500, 300), (300, 400), (7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 201), 1), 300: 300, 400: 300, 500: 300}
    assert close_groups(spark.createDataFrame([], "id long, v array<double>"), vec_col="v", dim=3, limit=0.1).count() == 0


@pytest.mark.parametrize("block_rows", [10_000, 30])
def test_first_close_row_equals_brute_force(spark, block_rows):
    rng = np.random.default_rng(8)
    X, M = rng.normal(size=(400, 3)), rng.normal(size=(60, 3))
    X[:50] = M[0] * rng.uniform(1, 5, size=(50, 1))
    tables = [spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)], "id long, v array<double>").repartition(3) for rows in (X, M)]
    found = first_close(*tables, vec_col="v", dim=3, limit=0.01, pivots=9, block_rows=block_rows)
    close = 1 - (X / np.linalg.norm(X, axis=1)[:, None]) @ (M / np.linalg.norm(M, axis=1)[:, None]).T <= 0.01
    assert {r["id"]: r["close_id"] for r in found.collect()} == {i: int(np.argmax(row)) for i, row in enumerate(close) if row.any()}
    assert first_close(tables[0], tables[1].limit(0), vec_col="v", dim=3, limit=0.01).count() == 0
