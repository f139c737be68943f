"""Snapshot I/O in the collectors' dated layout, for compatibility with tools that still use it."""

from collections.abc import Iterable

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rentlake.functions.paths import DATED_LAYOUT
from rentlake.schemas import LISTING_COLUMNS
from rentlake.sources.exports import export_parquet
from rentlake.sources.folders import map_concurrently
from rentlake.sources.tables import scan_parquet
from rentlake.sources.zones import Snapshot, Zone


def read_dated(spark: SparkSession, root: str, snapshot: Snapshot) -> DataFrame:
    """Read a snapshot's file or directory, inferring the schema. Raise an error if the path does not exist."""
    return scan_parquet(spark, dated_path(root, snapshot))


def export_dated(zone: Zone, snapshots: Iterable[Snapshot], root: str) -> None:
    """Export snapshots concurrently, overwriting each one's dated path under `root` with its listing columns."""

    @inheritable_thread_target(zone.spark)
    def export_snapshot(snapshot: Snapshot) -> None:
        export_parquet(
            zone.read([snapshot]).select(LISTING_COLUMNS), dated_path(root, snapshot)
        )

    map_concurrently(export_snapshot, set(snapshots))


def dated_path(root: str, snapshot: Snapshot) -> str:
    """Build a snapshot's path under `root` from its website and run date."""
    website, run_date = snapshot
    if "/" in website or not website.strip("."):
        raise ValueError(f"The website {website!r} cannot be the name of a folder.")
    return DATED_LAYOUT % (root, website, run_date, website, run_date)
