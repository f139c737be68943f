"""Replay a stored table through a streaming job to simulate incoming data."""

from pyspark.sql import DataFrame

from rentlake.operators.batches import arrival_batches
from rentlake.session import session_settings
from rentlake.sources.parquet import parquet_writer
from rentlake.streaming.job import StreamJob

_SPLITS_PER_PARTITION = 32


def replay(job: StreamJob, source_df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Write all rows of a file scan to the job's inbox in storage order, and return the job's result.

    The job stops after each input batch and resumes from its checkpoint for the next.
    """
    # The state store's partition count is fixed on the first run, so size it for the whole table.
    num_partitions = max(
        source_df.rdd.getNumPartitions() // _SPLITS_PER_PARTITION,
        job.spark.sparkContext.defaultParallelism,
    )
    rows_per_file = source_df.count() // (num_batches * num_partitions) + 1
    with session_settings(
        job.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        for batch_df in arrival_batches(source_df, num_batches):
            parquet_writer(batch_df, "append").option(
                "maxRecordsPerFile", rows_per_file
            ).save(job.inbox)
            job.catch_up()
    return job.result()
