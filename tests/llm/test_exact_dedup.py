import pytest
from pyspark.sql import functions as F

from rentlake.llm.exact_dedup import MergeTree, find_exact_duplicates, merge_digests
from tests.llm.corpora import make_documents_df
from tests.support import assert_same_rows, collect_rows, collect_tuples


@pytest.mark.parametrize(
    ("options", "keep_ids"),
    [
        ({}, [1, 2, 1, 4, 4, 6]),
        ({"keep": "largest", "ignore_ascii_case": True}, [3, 3, 3, 5, 5, 6]),
    ],
)
def test_options_determine_which_duplicate_is_kept(spark, options, keep_ids):
    groups_df = find_exact_duplicates(
        make_documents_df(spark, {1: "aé", 2: "Aé", 3: "aé", 4: None, 5: "", 6: "aÉ"}),
        **options
    )
    assert collect_tuples(groups_df, "doc_id", "keep_id") == list(
        enumerate(keep_ids, start=1)
    )


@pytest.mark.parametrize(("fan_in", "rounds"), [(2, 4), (3, 3), (16, 1)])
def test_tree_merge_handles_skew_and_hash_collisions(spark, capsys, fan_in, rounds):
    text_col = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 401)
    digests_df = spark.range(0, 3000, 1, 11).select(
        F.xxhash64(text_col % 40).alias("digest"),
        F.unhex(F.sha2(text_col.cast("string"), 256)).alias("sha256"),
        F.lit(5).cast("bigint").alias("size"),
        F.xxhash64("id").alias("rank"),
    )
    merged_df = merge_digests(digests_df, MergeTree(fan_in, merge_entries=200))
    merged_df.explain()
    assert capsys.readouterr().out.count("Exchange") == rounds
    grouped = digests_df.groupBy("digest", "sha256", "size")
    assert_same_rows(
        merged_df,
        collect_rows(
            grouped.agg(F.min("rank").alias("rank"), F.count("*").alias("copies"))
        ),
    )
