"""The physical plans have the shape the library relies on at scale."""

from quiver.plans import lookups, scoring


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, tables):
    p = plan(lookups.filter_and_three_way(spark, tables))
    assert "PushedFilters: [IsNotNull(category), IsNotNull(price), IsNotNull(rating), EqualTo(category,general)" in p


def test_unfetched_vectors_are_not_read(spark, tables):
    p = plan(lookups.collection_scan(spark, tables))
    read_schema = p[p.index("ReadSchema:"):].split("\n")[0]
    assert "text_vec" not in read_schema and "shape_vec" not in read_schema


def test_single_query_search_is_a_top_k(spark, tables):
    p = plan(scoring.knn_cosine(spark, tables))
    assert "TakeOrderedAndProject" in p
    assert "Sort [" not in p.split("TakeOrderedAndProject")[1].split("\n")[0]


def test_ranking_everything_avoids_a_single_partition_window(spark, tables):
    p = plan(scoring.knn_without_limit(spark, tables))
    assert "SinglePartition" not in p
