"""Aggregate daily snapshot rows into offers. All aggregations combine rows map-side before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.operators.relational import aggregate_sorted
from rentlake.schemas import OFFER_KEYS, SNAPSHOT_KEYS


def filter_priced(listings: DataFrame) -> DataFrame:
    """Keep rows with a finite, positive price."""
    return listings.filter((F.col("price") > 0) & (F.col("price") < float("inf")))


def with_price_per_m2(listings: DataFrame) -> DataFrame:
    """Keep priced rows with a positive area and add the rent per square meter as `price_m2`."""
    return (
        filter_priced(listings)
        .filter(F.col("area") > 0)
        .withColumn("price_m2", F.try_divide("price", "area"))
    )


def dedupe_by_row_id(listings: DataFrame, *columns: str) -> DataFrame:
    """Select `row_id` and the given columns, deduplicating rows that were loaded more than once."""
    return listings.select("row_id", *columns).distinct()


def daily_prices(listings: DataFrame) -> DataFrame:
    """Return the lowest valid `price` per offer and day."""
    return (
        filter_priced(listings)
        .groupBy(*OFFER_KEYS, "run_date")
        .agg(F.min("price").alias("price"))
    )


def build_site_calendar(listings: DataFrame) -> DataFrame:
    """Return each website's snapshot dates, with the adjacent snapshot dates in `previous_day` and `next_day`."""
    window = Window.partitionBy("website").orderBy("run_date")
    adjacent_dates = {
        "previous_day": F.lag("run_date").over(window),
        "next_day": F.lead("run_date").over(window),
    }
    return listings.select(SNAPSHOT_KEYS).distinct().withColumns(adjacent_dates)


def get_site_date_ranges(listings: DataFrame) -> DataFrame:
    """Return each website's earliest and latest snapshot dates as `site_first_day` and `site_last_day`."""
    return listings.groupBy("website").agg(
        F.min("run_date").alias("site_first_day"),
        F.max("run_date").alias("site_last_day"),
    )


def first_price(price_col: str = "price", date_col: str = "run_date") -> Column:
    """Return an aggregate expression for the lowest price on the earliest date."""
    return F.min(F.struct(date_col, price_col))[price_col]


def last_price(price_col: str = "price", date_col: str = "run_date") -> Column:
    """Return an aggregate expression for the lowest price on the latest date."""
    return -F.max(F.struct(date_col, F.negative(price_col).alias(price_col)))[price_col]


def summarize_offers(listings: DataFrame) -> DataFrame:
    """Return one summary row per priced offer. Spark prunes any unused aggregate columns.

    `offer_id` is the offer's lowest `row_id`, and `days` is the set of dates it was listed. `first_price` and
    `last_price` are its daily prices on `first_seen` and `last_seen`, and `lowest_price` is its overall minimum.
    """
    return aggregate_sorted(
        filter_priced(listings),
        OFFER_KEYS,
        offer_id=F.min("row_id"),
        first_seen=F.min("run_date"),
        last_seen=F.max("run_date"),
        first_price=first_price(),
        last_price=last_price(),
        lowest_price=F.min("price"),
        days=F.collect_set("run_date"),
    )
