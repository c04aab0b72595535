import pytest

from quiver.llm import queries
from tests.compare import assert_same, duck_rows, duckdb_over, spark_rows


@pytest.mark.parametrize(
    ("query", "sql", "key"),
    [
        (queries.url_verdicts, queries.URL_VERDICTS_SQL, ["page_id"]),
        (queries.exact_copy_groups, queries.EXACT_COPY_GROUPS_SQL, ["doc_id"]),
    ],
)
def test_query_matches_reference_sql(spark, tables, query, sql, key):
    assert_same(spark_rows(query(spark, tables)), duck_rows(duckdb_over(tables), sql), key)
