"""A keyed changelog table to which a stream writes only the rows that changed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rentlake.operators.relational import keep_last
from rentlake.sources.folders import exists, list_partition_values
from rentlake.sources.parquet import parquet_writer
from rentlake.sources.versioned import VersionedTable, collect_buckets


@dataclass(frozen=True)
class UpdateLog:
    """A log of upserts in `batch=<n>/` partitions under `root`. For each key, the latest batch takes precedence.

    Every `compact_every` batches the changes are compacted into a summary table with one row per key, so the cost of
    reading the current rows is independent of the log's length. Batch IDs come from one stream's checkpoint, so a
    log must not be shared or reused with a new checkpoint.
    """

    spark: SparkSession
    root: str
    keys: Sequence[str]
    compact_every: int = 16

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changes. A retried batch overwrites its own partition."""
        writer = parquet_writer(changes_df, "overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(f"{self.root}/batch={batch_id}")
        if batch_id - self._summary.version() >= self.compact_every:
            self._fold(before=batch_id)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been fully written."""
        return exists(self.spark, f"{self.root}/batch={batch_id}/_SUCCESS")

    def changes(self) -> DataFrame:
        """Return the full change history, with the batch ID in the `batch` column."""
        return self.spark.read.parquet(self.root)

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._unfolded()).drop("batch")

    @property
    def _summary(self) -> VersionedTable:
        """The compacted table. Its version is the ID of the first uncompacted batch."""
        return VersionedTable(self.spark, f"{self.root}/_summary")

    def _fold(self, before: int) -> None:
        completed_df = self._unfolded().filter(f"batch < {before}")
        bucket_col = self._summary.bucket_of(*self.keys)
        changed_buckets = collect_buckets(completed_df.select(bucket_col))
        self._summary.commit(
            self._newest(completed_df, changed_buckets).select("*", bucket_col),
            changed_buckets,
            before,
        )

    def _unfolded(self) -> DataFrame:
        start_id = self._summary.version()
        batch_ids = [
            batch
            for batch in list_partition_values(self.spark, self.root, "batch")
            if int(batch) >= start_id
        ]
        return self.spark.read.option("basePath", self.root).parquet(
            *(f"{self.root}/batch={n}" for n in batch_ids)
        )

    def _newest(
        self, changes_df: DataFrame, buckets: set[int] | None = None
    ) -> DataFrame:
        if self._summary.version():
            changes_df = changes_df.unionByName(
                self._summary.read(buckets).drop("bucket")
            )
        return keep_last(changes_df, self.keys, ["batch"])
