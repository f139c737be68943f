from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.llm import queries
from rentlake.llm.corpus import exclude_documents
from rentlake.llm.joins import bloom_filter_join
from rentlake.operators.sizing import MAX_BROADCAST_BYTES
from rentlake.scratch import materialize
from rentlake.session import session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, make_dirty_documents
from tests.support import assert_same_rows, collect_rows, collect_tuples


def broadcast_threshold(spark, n_bytes: int):
    return session_settings(
        spark,
        {
            MAX_BROADCAST_BYTES: str(n_bytes),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def iter_shuffle_write_counts(node) -> Iterator[int]:
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for i in range(node.children().size()):
            yield from iter_shuffle_write_counts(node.children().apply(i))

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return sum(iter_shuffle_write_counts(df._jdf.queryExecution().executedPlan()))


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    """Build the left side of the join, with column names that collide with the Bloom filter's.

    The join key has a narrower type than on the right, is not the first column, and contains nulls and duplicates.
    """
    key = F.when(F.col("id") % 97 != 0, F.col("id") % 9000 - 50).cast("int")
    return materialize(
        spark.range(10_000).select(
            F.col("id").alias("word"), key.alias("key"), F.lit(0).alias("bits")
        )
    )


@pytest.fixture(scope="module")
def stored(spark) -> DataFrame:
    keys_df = (
        spark.range(-40, 7960, 20)
        .union(spark.range(1))
        .union(spark.range(1).select(F.lit(None)))
    )
    return materialize(
        keys_df.select(F.col("id").alias("key"), (F.col("id") * 2).alias("value"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "n_bytes", [0, 500, 10**6], ids=["shuffled", "sifted", "broadcast"]
)
def test_all_strategies_match_standard_join(spark, rows, stored, how, n_bytes):
    with broadcast_threshold(spark, n_bytes):
        expected = rows.join(stored, "key", how)
        assert_same_rows(
            bloom_filter_join(rows, stored, "key", how).select(expected.columns),
            collect_rows(expected),
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_avoids_shuffling_most_unmatched_rows(spark, rows, stored, how):
    with broadcast_threshold(spark, 4000):
        assert (
            800
            < count_shuffled_rows(bloom_filter_join(rows, stored, "key", how))
            < 1200
        )


def test_exclude_documents_preserves_columns_with_bloom_filter(spark):
    docs_df = make_dirty_documents(make_documents_df(spark, EDGE_CASE_TEXTS))
    with broadcast_threshold(spark, 64):
        result_df = exclude_documents(docs_df, spark.range(2, 9).toDF("doc_id"))
        assert result_df.dtypes == docs_df.dtypes
        assert set(collect_tuples(result_df, "doc_id", "text")) == {
            row for row in EDGE_CASE_TEXTS.items() if not 2 <= row[0] < 9
        }


@pytest.mark.parametrize(
    "query",
    [
        queries.secret_scan,
        queries.decontamination,
        queries.near_dedup,
        queries.substring_dedup,
    ],
)
def test_bloom_filter_does_not_change_operator_results(spark, odd_corpus, query):
    expected = collect_rows(query(spark, odd_corpus))
    with broadcast_threshold(spark, 96):
        assert_same_rows(query(spark, odd_corpus), expected)
