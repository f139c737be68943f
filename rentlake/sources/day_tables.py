"""An append-only table partitioned by day."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentlake.operators.relational import filter_unseen_rows
from rentlake.sources.folders import list_partition_values
from rentlake.sources.parquet import read_partitions, write_partitions


@dataclass(frozen=True)
class DayTable:
    """A table stored as `run_date=<day>/` partitions under `root`.

    Streaming jobs persist their state here: a micro-batch reads only the partitions it touches, not the full history.
    """

    spark: SparkSession
    root: str
    schema: StructType

    def read(self, run_dates: Iterable[date] | None = None) -> DataFrame:
        """Read the existing partitions for `run_dates`, or all partitions by default."""
        existing_dates = list_partition_values(self.spark, self.root, "run_date")
        selected_dates = (
            existing_dates
            if run_dates is None
            else existing_dates & {day.isoformat() for day in run_dates}
        )
        partition_dirs = [
            f"{self.root}/run_date={day}" for day in sorted(selected_dates)
        ]
        return read_partitions(self.spark, self.root, partition_dirs, self.schema)

    def append(self, df: DataFrame) -> None:
        """Append all rows in `df`."""
        write_partitions(df, self.root, ["run_date"], "append")

    def append_new(
        self, df: DataFrame, id_columns: Sequence[str], run_dates: Iterable[date]
    ) -> None:
        """Append one row per ID not yet stored for `run_dates`. Rows with the same ID must be exact duplicates."""
        self.append(filter_unseen_rows(df, self.read(run_dates), id_columns))
