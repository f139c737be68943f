"""Rent levels and trends by location. All quantiles are exact, and rows loaded more than once are deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.dates import week_start
from rentlake.functions.locations import extract_city
from rentlake.functions.numbers import is_finite
from rentlake.operators.offers import dedupe_by_row_id, filter_priced, with_price_per_m2
from rentlake.operators.quantiles import Quantile, aggregate_with_quantiles
from rentlake.operators.relational import (
    aggregate_sorted,
    join_null_safe,
    hashed_window,
)
from rentlake.operators.sizing import max_group_size
from rentlake.schemas import OFFER_KEYS
from rentlake.scratch import materialize
from rentlake.session import limit_task_size

_ROLLUP_LEVELS = ["week_start", "city", "bedrooms"]
_DAYS_PER_WEEK = 7


def neighborhood_rents(listings: DataFrame) -> DataFrame:
    """Compute supply, rent quartiles, median rent per square meter and median fee per day and neighborhood."""
    keys = ["run_date", "neighborhood"]
    priced = filter_priced(listings).withColumns(
        {
            "price_m2": F.when(F.col("area") > 0, F.try_divide("price", "area")),
            "fee": F.when(is_finite("condominium"), F.col("condominium")),
        }
    )
    return aggregate_with_quantiles(
        priced.select("row_id", *keys, "website", "price", "price_m2", "fee"),
        keys,
        {
            "listings": F.count("*"),
            "websites": F.size(F.collect_set("website")).cast("bigint"),
        },
        {
            "p25_price": Quantile("price", 0.25),
            "median_price": Quantile("price", 0.5),
            "p75_price": Quantile("price", 0.75),
            "median_price_m2": Quantile("price_m2", 0.5),
            "median_condominium": Quantile("fee", 0.5),
        },
        distinct=True,
    )


def rent_rollup(listings: DataFrame) -> DataFrame:
    """Roll up listing counts, distinct offers, and mean and median rent by week, city and bedrooms, with subtotals.

    `detail` is the number of those three columns that a row is grouped by; the others are null.
    """
    priced = filter_priced(listings).withColumns(
        {"week_start": week_start(), "city": extract_city()}
    )
    keys = ["detail", *_ROLLUP_LEVELS]
    grouping_sets = [
        [*_ROLLUP_LEVELS[:depth], "price"] for depth in range(len(_ROLLUP_LEVELS) + 1)
    ]
    price_counts = (
        dedupe_by_row_id(priced, *_ROLLUP_LEVELS, "price")
        .groupingSets(grouping_sets, *_ROLLUP_LEVELS, "price")
        .agg(_grouping_depth(), F.count("*").alias("rows"))
    )
    rent_stats = aggregate_with_quantiles(
        price_counts,
        keys,
        {
            "listings": F.sum("rows"),
            "mean_price": F.sum(F.col("price") * F.col("rows")) / F.sum("rows"),
        },
        {"median_price": Quantile("price", 0.5)},
        weight="rows",
        at_most=listings.count(),
    )
    joined = join_null_safe(rent_stats, _roll_up_distinct_offers(priced), keys)
    return joined.select(*keys, "listings", "offers", "mean_price", "median_price")


def rolling_rent_trend(listings: DataFrame) -> DataFrame:
    """Compute each city's trailing seven-day median rent per square meter and its week-over-week ratio."""
    priced = with_price_per_m2(listings).withColumn("city", extract_city())
    keys = ["city", "run_date"]
    daily_counts = (
        dedupe_by_row_id(priced, *keys, "price_m2").groupBy(*keys, "price_m2").count()
    )
    # Listings stay up for weeks, so partitioning by price lets the 7x exploded rows aggregate before the next shuffle.
    exploded = daily_counts.repartition("city", "price_m2").withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_WEEK - 1)))
    )
    rolling_counts = exploded.groupBy(
        "city", "price_m2", F.date_add("run_date", "age").alias("run_date")
    ).agg(F.sum("count").alias("rows"), F.min("age").alias("age"))
    with limit_task_size(listings.sparkSession, listings.count()):
        rolling_stats = aggregate_with_quantiles(
            rolling_counts,
            keys,
            {"listings": F.sum("rows"), "has_own_rows": F.min("age") == 0},
            {"median_price_m2": Quantile("price_m2", 0.5)},
            weight="rows",
            at_most=_DAYS_PER_WEEK * max_group_size(priced, keys),
        )
        medians = materialize(rolling_stats.filter("has_own_rows"))
    previous_week = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("run_date"))
        .rangeBetween(-_DAYS_PER_WEEK, -_DAYS_PER_WEEK)
    )
    ratio = F.try_divide(
        "median_price_m2", F.max("median_price_m2").over(previous_week)
    )
    return medians.select(
        *keys, "listings", "median_price_m2", ratio.alias("week_ratio")
    )


def compute_chained_rent_index(listings: DataFrame) -> DataFrame:
    """Compute a chain-linked weekly rent index per city, with a base of 100.

    A week's `link` is the geometric mean of the price ratios of offers that were also listed the previous week,
    so changes in the mix of offers do not affect the index.
    """
    weekly_prices = (
        filter_priced(listings)
        .groupBy(*OFFER_KEYS, week_start().alias("week_start"))
        .agg(F.min("price").alias("price"))
    )
    offer_window = hashed_window(OFFER_KEYS).orderBy("week_start")
    is_matched = (
        F.date_diff("week_start", F.lag("week_start").over(offer_window))
        == _DAYS_PER_WEEK
    )
    log_growth = F.when(
        is_matched, F.log("price") - F.log(F.lag("price").over(offer_window))
    )
    links = (
        weekly_prices.select(
            extract_city().alias("city"), "week_start", log_growth.alias("growth")
        )
        .groupBy("city", "week_start")
        .agg(
            F.count("growth").alias("matched_offers"),
            F.exp(F.zeroifnull(F.avg("growth"))).alias("link"),
        )
    )
    cumulative_window = Window.partitionBy("city").orderBy("week_start")
    return links.withColumn(
        "rent_index", 100 * F.product("link").over(cumulative_window)
    )


def _roll_up_distinct_offers(listings: DataFrame) -> DataFrame:
    """Roll up distinct offer counts. An offer has one city and bedroom count, so they are additive except over weeks."""
    offers = aggregate_sorted(listings, OFFER_KEYS, weeks=F.collect_set("week_start"))
    offer_weeks = offers.select(
        extract_city().alias("city"),
        "bedrooms",
        F.posexplode("weeks").alias("nth", "week_start"),
    )
    distinct_count = F.when(
        F.grouping("week_start") == 1, F.count_if(F.col("nth") == 0)
    ).otherwise(F.count("*"))
    return offer_weeks.rollup(_ROLLUP_LEVELS).agg(
        _grouping_depth(), distinct_count.alias("offers")
    )


def _grouping_depth() -> Column:
    return sum(1 - F.grouping(level) for level in _ROLLUP_LEVELS).alias("detail")
