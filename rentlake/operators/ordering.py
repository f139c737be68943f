"""Skew-tolerant sorting and row numbering within groups."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.operators.relational import join_null_safe, hashed_window
from rentlake.operators.sizing import transform_by_group_size
from rentlake.schemas import SNAPSHOT_KEYS
from rentlake.scratch import materialize


def union_listings(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, keeping duplicates, and number each snapshot's rows in page order as `listing_no`."""
    listings = reduce(DataFrame.unionByName, dfs)
    order_by = [
        name
        for name in ("search_url", "page_no", "card_pos", "row_id")
        if name in listings.columns
    ]
    return add_row_number(listings, SNAPSHOT_KEYS, order_by, "listing_no")


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, a zero-based row number within each group, sorted by `order_by`."""
    row_number = (
        F.row_number().over(hashed_window(keys).orderBy(*order_by)).cast("bigint") - 1
    )
    return transform_by_group_size(
        df,
        keys,
        small=lambda small_df: small_df.withColumn(output_col, row_number),
        hot=lambda hot_df: add_row_number_skewed(hot_df, keys, order_by, output_col),
    )


def add_row_number_skewed(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add row numbers like `add_row_number`, but for hot keys.

    Rows are numbered within each range partition, then offset by the group's row count in preceding partitions.
    """
    sorted_df = range_partition_and_sort(df, [*keys, *order_by])
    stats = sorted_df.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - F.col("_rows")
    offsets = stats.select(
        *keys, "_slice", (preceding_rows - F.col("_first")).alias("_shift")
    )
    joined_df = join_null_safe(sorted_df, materialize(offsets), [*keys, "_slice"])
    return joined_df.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID (`_slice`) and consecutive IDs within it (`_serial`).

    Range boundaries are sampled, so the result is materialized. A retried task could otherwise see different ones.
    """
    # Salting allows rows with identical sort keys to be split across partitions.
    salted_df = df.withColumn("_salt", F.spark_partition_id())
    sorted_df = (
        salted_df.repartitionByRange(*order_by, "_salt")
        .sortWithinPartitions(*order_by)
        .drop("_salt")
    )
    return materialize(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
