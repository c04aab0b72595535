"""Vector math columns against NumPy, including unusable vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quiver.functions import vectors as V


@pytest.fixture(scope="module")
def rows(spark):
    data = [
        (1, [3.0, 4.0, 0.0]),
        (2, [1.0, 2.0, -4.0]),
        (3, None),
        (4, []),
        (5, [1.0, 2.0]),
        (6, [0.0, 0.0, 0.0]),
        (7, [1.0, float("nan"), 2.0]),
        (8, [1.0, float("inf"), 2.0]),
    ]
    return spark.createDataFrame(data, "id long, v array<double>")


def _by_id(df, col):
    return {r["id"]: r[col] for r in df.collect()}


def test_cosine_distance_matches_numpy_and_nulls_unusable(rows):
    q = [1.0, 1.0, 1.0]
    got = _by_id(V.with_distance_column(rows, "v", q, 3, "cosine"), "distance")
    for i, v in [(1, [3.0, 4.0, 0.0]), (2, [1.0, 2.0, -4.0])]:
        a, b = np.array(v), np.array(q)
        assert got[i] == pytest.approx(1 - a @ b / (np.linalg.norm(a) * np.linalg.norm(b)), abs=1e-15)
    for i in (3, 4, 5, 6, 7, 8):
        assert got[i] is None


def test_euclidean_and_squared(rows):
    q = [0.0, 0.0, 0.0]
    d = _by_id(V.with_distance_column(rows, "v", q, 3, "euclidean"), "distance")
    s = _by_id(V.with_distance_column(rows, "v", q, 3, "euclidean", squared=True), "distance")
    assert d[1] == 5.0 and s[1] == 25.0
    assert d[6] == 0.0
    for i in (3, 4, 5, 7, 8):
        assert d[i] is None and s[i] is None


def test_scaling_leaves_cosine_unchanged(spark):
    df = spark.createDataFrame([(1, [0.3, -1.2, 2.5]), (2, [3.0, -12.0, 25.0])], "id long, v array<double>")
    got = _by_id(V.with_distance_column(df, "v", [1.0, 0.5, -0.25], 3, "cosine"), "distance")
    assert got[1] == pytest.approx(got[2], abs=1e-15)


def test_zero_or_wrong_length_query_is_an_error():
    with pytest.raises(ValueError):
        V.raw_cosine_distance("v", [0.0, 0.0, 0.0], 3)
    with pytest.raises(ValueError):
        V.raw_euclidean_distance("v", [1.0, 2.0], 3)


def test_normalize_example(rows):
    n, unit = V.normalized(F.col("v"))
    got = {r["id"]: (r["n"], r["u"]) for r in rows.select("id", n.alias("n"), unit.alias("u")).collect()}
    norm, u = got[2]
    assert norm == pytest.approx(math.sqrt(21))
    assert u == pytest.approx([1 / math.sqrt(21), 2 / math.sqrt(21), -4 / math.sqrt(21)])
    assert got[3] == (None, None)
    assert got[4] == (0.0, None)
    assert got[6][1] is None and got[7][1] is None


def test_tolerant_equality_examples(spark):
    ref = (1, "a", [1.0, 2.0])
    cases = [
        ((1, "a", [1.0, 2.00000000000001]), True),
        ((1, "b", [1.0, 2.001]), False),
        ((1, "a", [1.0, 3.0]), False),
        ((1, "b", [1.0, 2.0]), False),
        ((1, "a", [1.0, float("nan")]), False),
    ]
    data = [(i, *ref, *other) for i, (other, _) in enumerate(cases)]
    df = spark.createDataFrame(data, "i int, x long, y string, z array<double>, x2 long, y2 string, z2 array<double>")
    eq = (
        V.scalar_equal(F.col("x2"), F.col("x"))
        & V.scalar_equal(F.col("y2"), F.col("y"))
        & V.allclose(F.col("z2"), F.col("z"))
    )
    got = {r["i"]: r["eq"] for r in df.select("i", eq.alias("eq")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}


def test_nan_scalar_equals_nothing(spark):
    df = spark.createDataFrame([(float("nan"), float("nan")), (None, None), (1.0, 1.0)], "a double, b double")
    got = [r[0] for r in df.select(V.scalar_equal(F.col("a"), F.col("b"), floating=True)).collect()]
    assert got == [False, True, True]


def test_length_message(spark):
    df = spark.createDataFrame([([1.0, 2.0],)], "v array<double>")
    assert df.select(V.length_message(3, F.size("v"))).first()[0] == "Expected vector of length 3, got 2"
