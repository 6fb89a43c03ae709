"""Compare query results with their SQL equivalents run in DuckDB."""

import duckdb
import pytest

from tests.support import rows_of
from tripledger.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.balanced_shards, queries_sql.SHARD_PLACES),
        (queries.repeated_span_removal, queries_sql.REPEATED_SPAN_REMOVAL),
        (queries.line_quality_verdicts, queries_sql.TEXT_QUALITY_FIGURES),
    ],
    ids=["shards", "spans", "quality"],
)
def test_result_equals_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(sql)
        assert rows_of(query(spark, sample_dir), *expected.columns) == sorted(
            expected.fetchall()
        )
