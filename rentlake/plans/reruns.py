"""Reconcile and apply extraction reruns of full snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.operators.relational import keep_last
from rentlake.schemas import LISTING_COLUMNS, SNAPSHOT_KEYS
from rentlake.sources.zones import Zone, collect_snapshots


def get_latest_successful_reruns(reruns: DataFrame) -> DataFrame:
    """Return each snapshot's latest successful rerun by finish time, breaking ties by highest ID."""
    return keep_last(
        reruns.filter(F.col("outcome") == "ok"),
        SNAPSHOT_KEYS,
        ["finished_at", "rerun_id"],
    )


def apply_reruns(zone: Zone, reruns: DataFrame, rerun_listings: DataFrame) -> None:
    """Overwrite each successfully rerun snapshot with its latest successful rerun, even if that rerun is empty.

    `reruns` is the full log, so the operation is idempotent and order-independent.
    """
    latest_reruns = get_latest_successful_reruns(reruns).select(
        "rerun_id", *SNAPSHOT_KEYS
    )
    zone.replace(
        rerun_listings.join(latest_reruns, "rerun_id"), collect_snapshots(latest_reruns)
    )


def reconcile_reruns(
    listings: DataFrame, reruns: DataFrame, rerun_listings: DataFrame
) -> DataFrame:
    """Count the rows each rerun shares with the stored snapshot, and the rows it would remove and add.

    Rows are compared on their listing columns, and duplicates are counted.
    """
    rerun_keys = reruns.select("rerun_id", *SNAPSHOT_KEYS)
    stored = listings.join(rerun_keys, SNAPSHOT_KEYS).select(
        "rerun_id", *LISTING_COLUMNS, F.lit(True).alias("is_stored")
    )
    incoming = rerun_listings.select(
        "rerun_id", *LISTING_COLUMNS, F.lit(False).alias("is_stored")
    )
    listing_counts = (
        stored.unionByName(incoming)
        .groupBy("rerun_id", *LISTING_COLUMNS)
        .agg(
            F.count_if("is_stored").alias("stored"),
            F.count_if(~F.col("is_stored")).alias("delivered"),
        )
    )
    rerun_counts = listing_counts.groupBy("rerun_id").agg(
        F.sum("stored").alias("stored_rows"),
        F.sum("delivered").alias("rerun_rows"),
        F.sum(F.least("stored", "delivered")).alias("common_rows"),
    )
    return (
        rerun_keys.join(rerun_counts, "rerun_id", "left")
        .fillna(0)
        .withColumns(
            {
                "lost_rows": F.col("stored_rows") - F.col("common_rows"),
                "gained_rows": F.col("rerun_rows") - F.col("common_rows"),
            }
        )
    )
