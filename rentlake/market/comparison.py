"""Compare individual listings and offers with their local market."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.locations import extract_city
from rentlake.functions.numbers import array_median, is_finite
from rentlake.operators.offers import filter_priced, with_price_per_m2, summarize_offers
from rentlake.operators.ordering import add_row_number_skewed
from rentlake.operators.quantiles import Quantile, aggregate_with_quantiles
from rentlake.operators.relational import (
    join_null_safe,
    make_struct,
    top_n_per_group,
    hashed_window,
)
from rentlake.operators.sizing import transform_by_group_size, max_group_size
from rentlake.scratch import materialize

# A rent must be beyond an IQR fence by more than this, so rounding errors cannot flag a value exactly on the fence.
_FENCE_TOLERANCE = 1e-6

_MARKET_KEYS = ["neighborhood", "bedrooms"]
_SIZE_KEYS = [*_MARKET_KEYS, "area"]


def find_cheapest_listings(listings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` cheapest homes by rent plus fee per day, city and bedroom count, deduplicated across sites."""
    fee = F.when(
        is_finite("condominium") & (F.col("condominium") > 0), F.col("condominium")
    ).otherwise(0.0)
    with_total_cost = (
        filter_priced(listings)
        .dropna(subset="bedrooms")
        .withColumn("total_cost", F.col("price") + fee)
    )
    homes = with_total_cost.groupBy(
        "run_date", "address", "neighborhood", "area", "bedrooms", "total_cost"
    ).agg(F.min("row_id").alias("row_id"))
    keys = ["run_date", "city", "bedrooms"]
    cheapest = top_n_per_group(
        homes.withColumn("city", extract_city()), keys, ["total_cost", "row_id"], top_n
    )
    return cheapest.select(*keys, "place", "row_id", "total_cost")


def rent_outliers(
    listings: DataFrame, iqr_multiplier: float = 3.0, min_listings: int = 8
) -> DataFrame:
    """Return listings whose rent per square meter is over `iqr_multiplier` IQRs outside the neighborhood's quartiles.

    Quartiles are computed per day, skipping groups with fewer than `min_listings` rows. `side` is 'low' or 'high'.
    """
    keys = ["run_date", "neighborhood"]
    valid_listings = (
        with_price_per_m2(listings)
        .dropna(subset="neighborhood")
        .select("row_id", *keys, "price_m2")
    )
    quartiles = aggregate_with_quantiles(
        valid_listings,
        keys,
        {"listings": F.count("*")},
        {"q1": Quantile("price_m2", 0.25), "q3": Quantile("price_m2", 0.75)},
        distinct=True,
    )
    rent, q1, q3 = map(F.col, ["price_m2", "q1", "q3"])
    margin = iqr_multiplier * (q3 - q1)
    side = F.when(rent < q1 - margin - _FENCE_TOLERANCE, "low").when(
        rent > q3 + margin + _FENCE_TOLERANCE, "high"
    )
    with_quartiles = join_null_safe(
        valid_listings,
        quartiles.filter(F.col("listings") >= min_listings).drop("listings"),
        keys,
    )
    return with_quartiles.withColumn("side", side).dropna(subset="side").distinct()


def comparable_rents(listings: DataFrame, k: int = 5) -> DataFrame:
    """Compare each offer's latest price with the median price of its `k` nearest neighbors by floor area.

    Comparables have the same neighborhood and bedroom count, and ties are broken by lowest id. The only candidates
    are therefore the `k` + 1 lowest ids per area, from the offer's own area and the `k` next smaller and larger
    ones. Building this candidate list once per area avoids a pairwise self-join of offers.
    """
    valid_listings = listings.filter(
        (F.col("area") > 0)
        & F.col("bedrooms").isNotNull()
        & (F.col("neighborhood") != "")
    )
    offers = materialize(
        summarize_offers(valid_listings).select(
            "offer_id", *_SIZE_KEYS, F.col("last_price").alias("price")
        )
    )
    eligible = top_n_per_group(offers, _SIZE_KEYS, ["offer_id"], k + 1)
    offers_by_area = eligible.groupBy(_SIZE_KEYS).agg(
        F.collect_list(F.struct("area", "offer_id", "price")).alias("offers")
    )
    candidates = transform_by_group_size(
        offers_by_area,
        _MARKET_KEYS,
        small=lambda df: _collect_adjacent_by_window(df, k),
        hot=lambda df: _collect_adjacent_by_position(df, k),
        at_most=max_group_size(offers, _MARKET_KEYS),
    )

    def to_distance_struct(other: Column) -> Column:
        return make_struct(
            distance=F.abs(other["area"] - F.col("area")),
            offer_id=other["offer_id"],
            price=other["price"],
        )

    shortlist = F.slice(
        F.sort_array(F.transform("offers", to_distance_struct)), 1, k + 1
    )
    with_shortlist = join_null_safe(
        offers, candidates.select(*_SIZE_KEYS, shortlist.alias("shortlist")), _SIZE_KEYS
    )
    nearest = F.slice(
        F.filter("shortlist", lambda other: other["offer_id"] != F.col("offer_id")),
        1,
        k,
    )
    return with_shortlist.withColumn("nearest", nearest).select(
        "offer_id",
        "price",
        F.size("nearest").alias("comparables"),
        F.get("nearest.offer_id", 0).alias("nearest_id"),
        array_median("nearest.price").alias("comparable_price"),
    )


def _collect_adjacent_by_window(offers_by_area: DataFrame, radius: int) -> DataFrame:
    window = hashed_window(_MARKET_KEYS).orderBy("area").rowsBetween(-radius, radius)
    return offers_by_area.withColumn(
        "offers", F.flatten(F.collect_list("offers").over(window))
    )


def _collect_adjacent_by_position(offers_by_area: DataFrame, radius: int) -> DataFrame:
    position = F.col("position")
    exploded = add_row_number_skewed(
        offers_by_area, _MARKET_KEYS, ["area"], "position"
    ).withColumn(
        "receiver", F.explode(F.sequence(position - radius, position + radius))
    )
    collected = exploded.groupBy(*_MARKET_KEYS, "receiver").agg(
        F.max(F.when(position == F.col("receiver"), F.col("area"))).alias("area"),
        F.flatten(F.collect_list("offers")).alias("offers"),
    )
    return collected.dropna(subset="area").drop("receiver")
