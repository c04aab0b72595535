"""Filters, lookups and limits on the two-person collection."""

import pytest
from pyspark.sql import functions as F

from quiver.operators import filters as P
from quiver.operators.search import knn
from quiver.sources.collections import VectorField


@pytest.fixture(scope="module")
def people(spark):
    rows = [
        (1, "John", 20, [3.0, 0.0], [-1.0, 7.0, 0.0]),
        (2, "Jane", 30, [1.0, 2.0], [10.7, 0.1, -5.0]),
    ]
    return spark.createDataFrame(rows, "id long, name string, age long, embedding array<double>, other array<double>")


def names(df):
    return sorted(r["name"] for r in df.collect())


def test_comparisons(people):
    assert names(P.where_all(people, P.eq("name", "John"))) == ["John"]
    assert names(P.where_all(people, P.gte("age", 25))) == ["Jane"]
    assert names(P.where_all(people, P.lte("age", 25))) == ["John"]
    assert names(P.where_all(people, P.lt("age", 20))) == []
    assert names(P.where_all(people, P.gt("age", 30))) == []


def test_conjunction_in_any_nesting(people):
    assert names(P.where_all(people, P.lte("age", 25), P.eq("name", "Jane"))) == []
    a, b, c = P.gte("age", 25), P.eq("name", "Jane"), P.lt("age", 100)
    for pred in (P.all_of(a, b, c), P.all_of([a, [b, c]]), P.all_of([[a, b], c])):
        assert names(P.where_all(people, pred)) == ["Jane"]
    assert names(people.where(P.all_of())) == ["Jane", "John"]


def test_eq_none_means_null(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " ")], "id long, brand string")
    assert [r["id"] for r in P.where_all(df, P.eq("brand", None)).collect()] == [1]


def test_nan_and_null_in_ranges(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, None), (3, 50.0), (4, 60.0)], "id long, price double")
    assert sorted(r["id"] for r in P.where_all(df, P.gt("price", 50.0)).collect()) == [1, 4]
    assert sorted(r["id"] for r in P.where_all(df, P.lte("price", 60.0)).collect()) == [3, 4]


def test_search_top1_and_without_limit(people):
    f = VectorField("embedding", 2, "euclidean")
    top = knn(people, f, [1.8, 2.3], 1)
    assert [r["id"] for r in top.collect()] == [2]
    assert knn(people, f, [1.8, 2.3], None).count() == 2


def test_limit_rules(people):
    assert P.limit_by_id(people, 0).count() == 0
    assert [r["rank"] for r in P.limit_by_id(people, 5).orderBy("rank").collect()] == [1, 2]
    with pytest.raises(ValueError):
        P.limit_by_id(people, -1)


def test_lookup_by_ids(spark, people):
    ids = spark.createDataFrame([(2,), (2,), (99,), (None,)], "pid long")
    assert [r["id"] for r in P.get_by_ids(people, ids, ids_col="pid").collect()] == [2]
    assert P.get_by_id(people, 1).first()["name"] == "John"
    with pytest.raises(P.RecordNotFound, match="No record found with id 7"):
        P.get_by_id(people, 7)
    twice = people.unionByName(people.where(F.col("id") == 1))
    with pytest.raises(P.MultipleRecordsFound, match="Multiple records found with id 1"):
        P.get_by_id(twice, 1)
