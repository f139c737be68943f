"""The master table of all observed offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.operators.offers import first_price, last_price, summarize_offers
from rentlake.operators.relational import aggregate_sorted
from rentlake.schemas import OFFER_KEYS
from rentlake.scratch import ScratchTables, materialize
from rentlake.sources.versioned import VersionedTable, collect_buckets


def upsert_offers(table: VersionedTable, listings: DataFrame) -> None:
    """Upsert a batch of listings as a new table version, reading and writing only the affected buckets.

    Each offer stores the set of `days` on which it was seen. This makes the merge idempotent and independent of
    both batch order and how snapshots are split across batches.
    """
    offer_summaries = summarize_offers(listings).drop("offer_id", "lowest_price")
    with ScratchTables(table.spark) as scratch:
        offers = scratch.store(
            offer_summaries.select("*", table.bucket_of(*OFFER_KEYS))
        )
        affected_buckets = collect_buckets(offers)
        merged = aggregate_sorted(
            (
                offers.unionByName(table.read(affected_buckets))
                if table.version()
                else offers
            ),
            [*OFFER_KEYS, "bucket"],
            first_seen=F.min("first_seen"),
            last_seen=F.max("last_seen"),
            first_price=first_price("first_price", "first_seen"),
            last_price=last_price("last_price", "last_seen"),
            days=F.sort_array(F.array_distinct(F.flatten(F.collect_list("days")))),
        )
        table.commit(merged, affected_buckets)


def get_current_offers(table: VersionedTable) -> DataFrame:
    """Return every offer with its first and last seen dates, marked `active` if in its website's latest snapshot.

    The flag is derived at read time, so delisted offers become inactive without the merge having to rewrite them.
    """
    offers = table.read()
    latest_site_dates = materialize(
        offers.groupBy("website").agg(F.max("last_seen").alias("site_last_day"))
    )
    derived = {
        "days_seen": F.size("days").cast("bigint"),
        "active": F.col("last_seen") == F.col("site_last_day"),
    }
    return (
        offers.join(latest_site_dates, "website")
        .withColumns(derived)
        .drop("bucket", "days", "site_last_day")
    )
