"""Import files from single-machine collectors into typed tables, quarantining invalid input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.schemas import LISTING_COLUMNS, SNAPSHOT_KEYS
from rentlake.scratch import materialize
from rentlake.sources.csv_archive import read_csv_texts
from rentlake.sources.folders import exists
from rentlake.sources.parquet_archive import read_snapshot_files
from rentlake.sources.tables import overwrite_table
from rentlake.sources.zones import Zone, collect_snapshots


def import_snapshot_files(
    files: DataFrame, table_root: str, quarantine_path: str
) -> Zone:
    """Append the rows of dated Parquet files to the zone at `table_root`, and return that zone.

    Rows are deduplicated by file path and row number, so imports are idempotent and several collectors can
    write to one snapshot. An empty file still creates its snapshot. The quarantine table lists every file that
    was misnamed or unreadable on its latest import attempt.
    """
    spark = files.sparkSession
    records = materialize(read_snapshot_files(files))
    quarantine_df = records.filter(F.col("reason") != "empty").select(
        "file_path", "reason"
    )
    if exists(spark, quarantine_path):
        existing_df = spark.read.schema(quarantine_df.schema).parquet(quarantine_path)
        quarantine_df = materialize(
            quarantine_df.union(
                existing_df.join(files.select("file_path"), "file_path", "left_anti")
            )
        )
    overwrite_table(quarantine_df, quarantine_path)
    valid_df = records.filter(F.col("reason").isNull()).select(
        "file_path", "row_no", *SNAPSHOT_KEYS, *LISTING_COLUMNS
    )
    zone = Zone(spark, table_root, valid_df.schema)
    zone.append_new(valid_df, ["file_path", "row_no"])
    zone.add_empty(collect_snapshots(records.filter(F.col("reason") == "empty")))
    return zone


def import_csv_exports(
    files: DataFrame, table_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the target table with valid CSV records and the quarantine table with invalid ones; return both."""
    records = materialize(read_csv_texts(files))
    is_rejected = F.col("reason").isNotNull()
    return (
        overwrite_table(
            records.filter(~is_rejected).drop("record", "reason"), table_path
        ),
        overwrite_table(
            records.filter(is_rejected).drop(*LISTING_COLUMNS), quarantine_path
        ),
    )
