"""Split a stored table into consecutive batches for incremental processing."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def arrival_batches(scanned: DataFrame, count: int) -> list[DataFrame]:
    """Split all rows of a Parquet scan into `count` batches, following the row order within each file.

    A row's batch depends only on its index in its file, so it is stable regardless of how the scan is partitioned.
    """
    return _split_into_batches(scanned, F.col("_metadata.row_index"), count)


def day_batches(rows: DataFrame, count: int) -> list[DataFrame]:
    """Split all rows into `count` batches of whole, consecutive days."""
    return _split_into_batches(rows, F.col("run_date"), count)


def _split_into_batches(
    rows: DataFrame, split_col: Column, count: int
) -> list[DataFrame]:
    min_value, max_value = rows.select(F.min(split_col), F.max(split_col)).first()
    if min_value is None:
        return [rows] * count
    bounds = [
        min_value + (max_value - min_value) * step // count
        for step in range(1, count + 1)
    ]
    remaining_batches = (
        rows.filter((split_col > lower) & (split_col <= upper))
        for lower, upper in pairwise(bounds)
    )
    return [rows.filter(split_col <= bounds[0]), *remaining_batches]
