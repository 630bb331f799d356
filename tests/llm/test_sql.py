import pytest

from echopost.llm import queries, sql
from tests.helpers import assert_same_rows, run_duckdb_query

SQL_BY_QUERY = {
    queries.documents_without_boilerplate: sql.DOCUMENTS_WITHOUT_BOILERPLATE,
    queries.embedding_duplicates: sql.EMBEDDING_DUPLICATES,
    queries.archived_pages: sql.ARCHIVED_PAGES,
    queries.document_duplicates: sql.DOCUMENT_DUPLICATES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dirs, query):
    data_dir = data_dirs["sf0.01"]
    assert_same_rows(
        query(spark, data_dir), run_duckdb_query(SQL_BY_QUERY[query], data_dir)
    )
