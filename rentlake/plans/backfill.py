"""Promote a long date range in checkpointed batches, so an interruption loses at most the current batch."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions.numbers import is_finite
from rentlake.plans.promotion import promote
from rentlake.schemas import SNAPSHOT_KEYS, SNAPSHOT_SCHEMA
from rentlake.scratch import materialize
from rentlake.session import limit_task_size
from rentlake.sources.folders import exists
from rentlake.sources.parquet import parquet_writer
from rentlake.sources.zones import (
    Snapshot,
    Zone,
    merge_schemas,
    snapshots_to_dataframe,
    collect_snapshots,
)


class ZoneMismatchError(RuntimeError):
    """Raised when a promoted snapshot's schema or row count differs from that of its raw snapshot."""


@dataclass(frozen=True)
class Backfill:
    """A resumable job that promotes all raw snapshots from `first_day` to `last_day`, inclusive.

    A snapshot is recorded in the ledger table at `ledger_root` only after it is fully written. Existing
    processed data for an unrecorded snapshot is overwritten.
    """

    spark: SparkSession
    raw_root: str
    processed_root: str
    ledger_root: str
    first_day: date
    last_day: date
    snapshots_per_step: int = 500

    def run(self) -> DataFrame:
        """Promote pending snapshots and return a reconciliation report. Raise if row counts or schemas differ."""
        while self.step():
            pass
        snapshots = self._in_range()
        raw_summary = materialize(self._summary("raw", self.raw_root, snapshots))
        processed_summary = self._summary(
            "processed",
            self.processed_root,
            snapshots,
            F.count_distinct("row_id").alias("distinct_ids"),
            F.sum(F.when(is_finite("price"), F.col("price"))).alias("price_sum"),
        )
        joined_df = raw_summary.join(processed_summary, SNAPSHOT_KEYS, "full").fillna(
            0, ["raw_rows", "processed_rows", "distinct_ids"]
        )
        with limit_task_size(
            self.spark, raw_summary.select(F.sum("raw_rows")).first()[0] or 0
        ):
            comparison = materialize(joined_df)
        if mismatch := comparison.filter(
            "raw_rows != processed_rows OR raw_schema != processed_schema"
        ).first():
            raise ZoneMismatchError(
                f"The raw and processed zones disagree: {mismatch.asDict()}"
            )
        return comparison.drop("raw_schema", "processed_schema")

    def step(self) -> list[Snapshot]:
        """Promote, record and return the oldest batch of pending snapshots. An empty list means none remain."""
        snapshots = self.unfinished()[: self.snapshots_per_step]
        if snapshots:
            promote(Zone(self.spark, self.raw_root), snapshots, self.processed_root)
            parquet_writer(
                snapshots_to_dataframe(self.spark, snapshots).coalesce(1), "append"
            ).save(self.ledger_root)
        return snapshots

    def unfinished(self) -> list[Snapshot]:
        """Return the raw snapshots in the date range that are not in the ledger, oldest first."""
        pending = self._in_range()
        if pending and exists(self.spark, self.ledger_root):
            run_dates = [snapshot.run_date for snapshot in pending]
            ledger = self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(self.ledger_root)
            pending -= collect_snapshots(
                ledger.filter(F.col("run_date").between(min(run_dates), max(run_dates)))
            )
        return sorted(
            pending, key=lambda snapshot: (snapshot.run_date, snapshot.website)
        )

    def _summary(
        self, zone_name: str, root: str, snapshots: set[Snapshot], *metrics: Column
    ) -> DataFrame:
        """Return each snapshot's row count, schema string and `metrics` over `row_id` and `price` (null if absent)."""

        def summarize(df: DataFrame) -> DataFrame:
            input_cols = {
                name: F.col(name) if name in df.columns else F.lit(None)
                for name in ("row_id", "price")
            }
            typed_cols = [
                input_cols["row_id"].cast("string").alias("row_id"),
                input_cols["price"].try_cast("double").alias("price"),
            ]
            totals = (
                df.select(*SNAPSHOT_KEYS, *typed_cols)
                .groupBy(SNAPSHOT_KEYS)
                .agg(F.count("*").alias(f"{zone_name}_rows"), *metrics)
            )
            return totals.withColumn(
                f"{zone_name}_schema", F.lit(df.schema.simpleString())
            )

        return merge_schemas(
            [summarize(df) for _, df in Zone(self.spark, root).by_schema(snapshots)]
        )

    def _in_range(self) -> set[Snapshot]:
        raw_zone = Zone(self.spark, self.raw_root)
        raw_zone.require()
        return {
            snapshot
            for snapshot in raw_zone.snapshots()
            if self.first_day <= snapshot.run_date <= self.last_day
        }
