"""Read the latest market data from a zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.sources.zones import Zone


def read_latest_snapshots(zone: Zone) -> DataFrame:
    """Read only each website's latest snapshot, adding `days_behind` relative to the zone's latest run date."""
    zone.require()
    latest_snapshots = {
        snapshot.website: snapshot for snapshot in sorted(zone.snapshots())
    }.values()
    latest_date = max(
        (snapshot.run_date for snapshot in latest_snapshots), default=None
    )
    return zone.read(latest_snapshots).withColumn(
        "days_behind", F.date_diff(F.lit(latest_date), "run_date")
    )
