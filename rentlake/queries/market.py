"""Queries on rents, supply and offer lifecycles over the full history in `raw_listings`."""

from pyspark.sql import DataFrame, SparkSession

from rentlake.market import clipping, comparison, effects, history, rents, sketches
from rentlake.operators.batches import day_batches
from rentlake.plans.offer_table import get_current_offers, upsert_offers
from rentlake.queries.inputs import read_listings
from rentlake.scratch import create_scratch_folder
from rentlake.session import limit_task_size
from rentlake.sources.tables import overwrite_table
from rentlake.sources.versioned import VersionedTable
from rentlake.sources.zones import write_zone


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers added, removed and repriced between consecutive snapshots of each website."""
    return history.diff_snapshots(read_listings(spark, data_dir))


def upsert_current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all snapshots into the master offer table in three batches split by date, and return the result."""
    table = VersionedTable(spark, create_scratch_folder(spark, "offers"))
    for batch in day_batches(read_listings(spark, data_dir), 3):
        upsert_offers(table, batch)
    return get_current_offers(table)


def fill_snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of up to two days in the daily offer history, write it as a zone and read it back."""
    filled = history.fill_snapshot_gaps(read_listings(spark, data_dir))
    with limit_task_size(spark):
        zone = write_zone(filled, create_scratch_folder(spark, "filled"))
    return zone.read()


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validity periods of each offer's prices, write them as a table and read it back."""
    periods = history.build_price_history(read_listings(spark, data_dir))
    return overwrite_table(periods, f"{create_scratch_folder(spark, 'prices')}/history")


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's periods on the market, with the first and last price of each period."""
    return history.compute_time_on_market(read_listings(spark, data_dir))


def offer_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that an offer is still listed after a given number of days, by bedroom count."""
    return history.estimate_offer_survival(read_listings(spark, data_dir))


def neighborhood_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily supply and rent quantiles per neighborhood."""
    return rents.neighborhood_rents(read_listings(spark, data_dir))


def rent_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up supply and rent by week, city and bedrooms, with subtotals and a grand total."""
    return rents.rent_rollup(read_listings(spark, data_dir))


def rolling_rent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's rolling seven-day median rent per square meter with the previous week's."""
    return rents.rolling_rent_trend(read_listings(spark, data_dir))


def chained_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly chained rent index per city that tracks the same offers over time."""
    return rents.compute_chained_rent_index(read_listings(spark, data_dir))


def cheapest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five cheapest homes per day, city and bedroom count."""
    return comparison.find_cheapest_listings(read_listings(spark, data_dir))


def rent_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose rent per square meter is an outlier for their neighborhood."""
    return comparison.rent_outliers(read_listings(spark, data_dir))


def comparable_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each offer's price with that of its five closest comparables."""
    return comparison.comparable_rents(read_listings(spark, data_dir))


def clipped_rent_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each neighborhood's rent per square meter, excluding misparsed values and outliers."""
    return clipping.clipped_rent_levels(read_listings(spark, data_dir))


def site_and_neighborhood_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate website and neighborhood price effects, each controlling for the other."""
    return effects.fit_site_and_neighborhood_effects(read_listings(spark, data_dir))


def approx_distinct_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each website's daily, weekly and cumulative distinct offers from one stored sketch per snapshot."""
    daily_sketches = sketches.build_offer_sketches(read_listings(spark, data_dir))
    return sketches.approx_distinct_offers(
        overwrite_table(
            daily_sketches, f"{create_scratch_folder(spark, 'offers')}/sketches"
        )
    )


def approx_rent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate rent percentiles per city."""
    return sketches.approx_rent_quantiles(read_listings(spark, data_dir))


def frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that account for at least 0.1% of all listings, such as placeholders and high-rises."""
    return sketches.frequent_addresses(read_listings(spark, data_dir))
