"""Exact quantiles for groups of any size."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.operators.ordering import range_partition_and_sort
from rentlake.operators.relational import (
    aggregate_sorted,
    join_null_safe,
    alias_columns,
)
from rentlake.operators.sizing import transform_by_group_size
from rentlake.scratch import materialize


class Quantile(NamedTuple):
    """The value of `column` at position `fraction` x (n - 1) of its n sorted values, interpolated linearly."""

    column: str
    fraction: float


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    quantiles: Mapping[str, Quantile],
    *,
    distinct: bool = False,
    weight: str | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Return one row per group with standard `aggregates` and exact `quantiles`. Quantiles ignore nulls.

    Spark's built-in percentile buffers a whole group in one task, so it is used only for groups known to be
    small. `distinct` deduplicates the rows first. For pre-aggregated input, `weight` names the frequency
    column. See `transform_by_group_size` for `at_most`.
    """

    def aggregate_small_groups(groups_df: DataFrame) -> DataFrame:
        # Duplicates belong to the same small group, so deduplication and aggregation share one shuffle.
        input_df = groups_df.repartition(*keys).distinct() if distinct else groups_df
        return aggregate_sorted(
            input_df,
            keys,
            **aggregates,
            **_percentile_aggregates(quantiles, _weight_column(weight)),
        )

    def aggregate_hot_groups(groups_df: DataFrame) -> DataFrame:
        input_df = groups_df.distinct() if distinct else groups_df
        aggregated_df = input_df.groupBy(*keys).agg(*alias_columns(aggregates))
        return join_null_safe(
            aggregated_df,
            _range_partitioned_quantiles(input_df, keys, quantiles, weight),
            keys,
            "left",
        )

    return transform_by_group_size(
        df,
        keys,
        small=aggregate_small_groups,
        hot=aggregate_hot_groups,
        at_most=at_most,
    )


def _percentile_aggregates(
    quantiles: Mapping[str, Quantile], frequency: Column
) -> dict[str, Column]:
    """Build quantile expressions that share one aggregate per column, so its values are buffered and sorted once."""
    fractions_by_column = defaultdict(list)
    for column, fraction in quantiles.values():
        fractions_by_column[column].append(fraction)
    percentiles = {
        column: F.percentile(column, fractions, frequency)
        for column, fractions in fractions_by_column.items()
    }
    return {
        name: percentiles[column][fractions_by_column[column].index(fraction)]
        for name, (column, fraction) in quantiles.items()
    }


def _range_partitioned_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    weight: str | None,
) -> DataFrame:
    """Range-partition the distinct values, compute offsets, and search the partitions containing a quantile position."""
    columns = sorted({column for column, _ in quantiles.values()})
    series_keys = [*keys, "_column"]
    value_counts = df.withColumn("_rows", _weight_column(weight)).unpivot(
        [*keys, "_rows"], columns, "_column", "_value"
    )
    if weight is None:
        value_counts = value_counts.groupBy(*series_keys, "_value").agg(
            F.sum("_rows").alias("_rows")
        )
    sorted_df = range_partition_and_sort(
        value_counts.dropna(subset="_value"), [*series_keys, "_value"]
    )

    series_window = Window.partitionBy(*series_keys)
    partition_sizes = sorted_df.groupBy(*series_keys, "_slice").agg(
        F.sum("_rows").alias("_size")
    )
    offset, size = F.col("_earlier"), F.col("_size")
    partition_offsets = partition_sizes.withColumns(
        {
            "_earlier": F.sum(size).over(series_window.orderBy("_slice")) - size,
            "_total": F.sum(size).over(series_window),
        }
    )
    positions = F.array(*map(_quantile_position, quantiles.values()))
    target_partitions = partition_offsets.filter(
        F.exists(
            positions, lambda position: position.between(offset - 1, offset + size)
        )
    )

    cumulative_count = offset + F.sum("_rows").over(
        Window.partitionBy(*series_keys, "_slice").orderBy("_serial")
    )
    cumulative_df = join_null_safe(
        sorted_df, materialize(target_partitions), [*series_keys, "_slice"]
    ).withColumn("_end", cumulative_count)
    return cumulative_df.groupBy(*keys).agg(
        *(_interpolate(quantile).alias(name) for name, quantile in quantiles.items())
    )


def _weight_column(weight: str | None) -> Column:
    return F.lit(1) if weight is None else F.col(weight)


def _quantile_position(quantile: Quantile) -> Column:
    return F.when(
        F.col("_column") == quantile.column, quantile.fraction * (F.col("_total") - 1)
    )


def _interpolate(quantile: Quantile) -> Column:
    position = _quantile_position(quantile)
    lower = F.min(F.when(F.col("_end") > F.floor(position), F.col("_value")))
    upper = F.min(F.when(F.col("_end") > F.ceil(position), F.col("_value")))
    return lower + (upper - lower) * (F.max(position) % 1)
