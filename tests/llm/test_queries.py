import duckdb
import pytest

from tripmill.llm import queries, sql


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.archived_pages, sql.ARCHIVED_PAGES),
        (queries.near_duplicate_documents, sql.NEAR_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_embeddings, sql.NEAR_DUPLICATE_EMBEDDINGS),
    ],
    ids=["pages", "documents", "embeddings"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("pages", "documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").to_view(name)
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    sort_key = expected.column_names[0]
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )
