"""Approximate metrics over the full history, using sketches whose size is independent of the row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.locations import extract_city
from rentlake.functions.text import normalize_text
from rentlake.operators.offers import filter_priced
from rentlake.schemas import OFFER_KEYS, SNAPSHOT_KEYS

# 2^14 registers take 16 KB per sketch and give a standard error of 0.8%.
_REGISTER_BITS = 14
_MERGE_PARTITIONS = 256


def build_offer_sketches(listings: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of the offers in each snapshot, intended to be persisted."""
    # xxhash64 skips nulls, so include null flags to distinguish keys with nulls in different columns.
    offer_hash = F.xxhash64(*OFFER_KEYS, *map(F.isnull, OFFER_KEYS))
    return listings.groupBy(SNAPSHOT_KEYS).agg(
        F.hll_sketch_agg(offer_hash, _REGISTER_BITS).alias("sketch")
    )


def approx_distinct_offers(sketches: DataFrame) -> DataFrame:
    """Estimate each website's daily, trailing-week and cumulative distinct offers from `build_offer_sketches` output."""
    site_window = Window.partitionBy("website").orderBy(F.unix_date("run_date"))
    return sketches.select(
        *SNAPSHOT_KEYS,
        F.hll_sketch_estimate("sketch").alias("offers_day"),
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(site_window.rangeBetween(-6, 0))
        ).alias("offers_week"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(site_window)).alias(
            "offers_to_date"
        ),
    )


def approx_rent_quantiles(
    listings: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate rent percentiles per city. Each is an observed rent with a relative rank error of at most `rank_error`."""
    prices = F.percentile_approx(
        "price", [percentile / 100 for percentile in percentiles], round(1 / rank_error)
    )
    city_stats = (
        filter_priced(listings)
        .groupBy(extract_city().alias("city"))
        .agg(F.count("*").alias("listings"), prices.alias("prices"))
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "prices")).alias(
        "percent", "price"
    )
    return city_stats.select("city", "listings", quantiles).select(
        "city", "percent", "listings", "price"
    )


def frequent_addresses(listings: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return every address whose share of the rows with an address is at least `min_support`, and none below half that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. The sketch is sized to
    keep the error within a quarter of `min_support`, so a threshold at three quarters of it meets both guarantees.
    Per-task sketches are merged in two stages, since there may be too many for a single task.
    """
    n_counters = round(16 / min_support)
    top_k = round(2 / min_support)
    addresses = listings.select(normalize_text("address").alias("address")).filter(
        F.col("address") != ""
    )
    partial_sketches = addresses.groupBy(
        F.spark_partition_id() % _MERGE_PARTITIONS
    ).agg(
        F.expr(f"approx_top_k_accumulate(address, {n_counters})").alias("sketch"),
        F.count("*").alias("rows"),
    )
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    estimates = merged.select(
        "rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )
    frequent = estimates.filter(F.col("count") >= 0.75 * min_support * F.col("rows"))
    return frequent.select(
        F.col("item").alias("address"), F.col("count").alias("estimated_rows")
    )
