"""Test query plan properties that matter on a cluster but are not visible in small result sets."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from rentlake.market.effects import fit_site_and_neighborhood_effects
from rentlake.operators.ordering import (
    add_row_number_skewed,
    add_row_number,
    range_partition_and_sort,
)
from rentlake.operators.pages import get_latest_pages, parse_captures
from rentlake.operators.quantiles import Quantile, aggregate_with_quantiles
from rentlake.operators.relational import join_null_safe, top_n_per_group
from rentlake.operators.sizing import MAX_GROUP_ROWS, collect_bounded
from rentlake.queries import cards, market
from rentlake.scratch import ScratchTables, materialize
from rentlake.session import held_settings, session_settings
from rentlake.sources.tables import read_table
from rentlake.spec import DEFAULT_SELECTORS
from tests.brute_force import listings as brute_force
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def plan_of(capsys):
    def get_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def many_splits(spark):
    """Read small files as many input splits to simulate large files."""
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2kb"}):
        yield


def test_html_is_not_shuffled(spark, small_dir, many_splits, plan_of):
    pages = get_latest_pages(
        parse_captures(read_table(spark, small_dir, "page_captures"), DEFAULT_SELECTORS)
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_of(pages, "formatted")
    )
    assert len(shuffle_inputs) == 1 and "html" not in shuffle_inputs[0]


def test_card_parsing_uses_no_shuffle_or_python_udf(
    spark, small_dir, many_splits, plan_of
):
    assert not re.search(
        "Exchange|Python|Arrow", plan_of(cards.project_listing(spark, small_dir))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(market.approx_rent_quantiles(spark, small_dir), "formatted")
    assert "GreaterThan(price,0.0)" in plan
    assert "ReadSchema: struct<price:double,neighborhood:string>" in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(0, 100, 1, 4).withColumn("key", F.col("id") % 2)
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        plan_of(top_n_per_group(df, ["key"], ["id"], 5)),
    )


def test_join_to_own_aggregate_splits_skewed_key(spark, tight_limits, plan_of):
    df = spark.range(0, 200_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 50 == 0, F.col("id")).otherwise(1)
    )
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
    }
    with session_settings(spark, skew_settings):
        joined_df = join_null_safe(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 200_000
        assert "skew=true" in plan_of(joined_df)


def test_equal_keys_are_spread_across_range_partitions(spark, tight_limits):
    partitioned_df = range_partition_and_sort(
        spark.range(0, 9_000, 1, 9).withColumn("key", F.col("id") * 0), ["key"]
    )
    assert (
        partitioned_df.groupBy("_slice").count().select(F.max("count")).first()[0]
        <= 4_000
    )


def test_quantiles_interpolate_across_partition_boundaries(spark, tight_limits):
    df = spark.range(90).select(
        (F.col("id") % 3).alias("key"),
        F.when(F.col("id") > 3, F.col("id") ** 2).alias("x"),
    )
    quantiles = {
        f"p{percent}": Quantile("x", percent / 100)
        for percent in (0, 10, 33, 50, 99, 100)
    }
    expected = df.groupBy("key").agg(
        *(F.percentile(*quantile).alias(name) for name, quantile in quantiles.items())
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        actual = aggregate_with_quantiles(
            df, ["key"], {"rows": F.count("*")}, quantiles
        )
    assert_same_rows(actual.drop("rows"), collect_rows(expected))


def test_row_numbering_of_many_skewed_groups_uses_single_shuffle(spark, plan_of):
    df = spark.range(12_000).withColumn("key", F.col("id") % 1_200)
    with session_settings(
        spark,
        {MAX_GROUP_ROWS: "6", "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        numbered_df = add_row_number(df, ["key"], ["id"], "number")
        assert "Exchange hashpartitioning" not in plan_of(
            add_row_number_skewed(df, ["key"], ["id"], "number")
        )
    assert (
        numbered_df.filter(F.col("number") == F.floor(F.col("id") / 1_200)).count()
        == 12_000
    )


def test_scratch_tables_are_freed_individually_or_on_exit(spark):
    with ScratchTables(spark) as scratch:
        tables = [scratch.store(spark.range(5)) for _ in range(2)]
        first_path, second_path = (
            Path(urlparse(table.inputFiles()[0]).path) for table in tables
        )
        scratch.free(tables[0])
        assert not first_path.exists() and tables[1].count() == 5
    assert not second_path.exists()


def test_setting_persists_until_last_overlapping_context_exits(spark):
    first, second = (
        held_settings(spark, {"spark.rentlake.example": "on"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.rentlake.example") == "on"
    assert spark.conf.get("spark.rentlake.example", None) is None


def test_matrix_free_effects_solver_matches_brute_force(spark, odd_dir):
    effects = fit_site_and_neighborhood_effects(
        read_table(spark, odd_dir, "raw_listings"), direct_up_to=0
    )
    assert_same_rows(effects, brute_force.site_and_neighborhood_effects(odd_dir))


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = materialize(spark.range(5))
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 10 rows"):
        collect_bounded(spark.range(11), 10)
