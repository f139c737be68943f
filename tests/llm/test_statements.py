import duckdb
import pytest

from rentlake.llm import queries, sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, sql.EQUAL_TEXT_GROUPS),
        (queries.decontamination, sql.BENCHMARK_OVERLAP),
    ],
    ids=["exact_dedup", "decontamination"],
)
def test_query_matches_duckdb_sql(spark, corpus_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{corpus_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(query(spark, corpus_dir), expected)
