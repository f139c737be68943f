"""Compute global running totals without a single-partition sort."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from rentlake.scratch import materialize


def with_exclusive_running_total(
    df: DataFrame, order_by: Sequence[str], weight_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Add `output_col`, the sum of `weight_col` over all preceding rows, and also return the grand total.

    `order_by` must uniquely identify each row, and `weight_col` must not be null. Each range partition is summed
    locally, and only one total per partition is collected. Range boundaries are sampled, so the partitions are
    materialized before use: a retried task could otherwise see different boundaries. `df` is evaluated twice, once
    for that sampling.
    """

    def add_partition_running_total(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            weights = batch[weight_col].to_numpy().astype(np.int64)
            yield batch.append_column(
                output_col, pa.array(running_total + np.cumsum(weights) - weights)
            )
            running_total += int(weights.sum())

    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_totals_df = sorted_df.mapInArrow(
        add_partition_running_total,
        StructType(list(df.schema)).add(output_col, LongType()),
    )
    partitioned_df = materialize(
        local_totals_df.withColumn("_slice", F.spark_partition_id())
    )
    partition_sums = dict(
        partitioned_df.groupBy("_slice").agg(F.sum(weight_col)).collect()
    )
    prefix_sums = list(
        accumulate(
            (
                partition_sums.get(i, 0)
                for i in range(max(partition_sums, default=0) + 1)
            ),
            initial=0,
        )
    )
    partition_offset = F.lit(np.array(prefix_sums, np.int64))[F.col("_slice")]
    return (
        partitioned_df.select(
            *df.columns, (F.col(output_col) + partition_offset).alias(output_col)
        ),
        prefix_sums[-1],
    )
