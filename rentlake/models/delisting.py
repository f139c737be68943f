"""Which offers will leave the market within a week?"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.models.features import (
    RentLevels,
    clamp,
    build_feature_vector,
    fit_cached,
    log_area,
    room_counts,
)
from rentlake.operators.offers import daily_prices, filter_priced, get_site_date_ranges
from rentlake.operators.relational import hashed_window
from rentlake.schemas import OFFER_KEYS
from rentlake.scratch import materialize

# An offer has left within a week if it stays away for the whole second week. A shorter absence may be a pause.
HORIZON_DAYS = 14


def backtest_delisting(listings: DataFrame) -> DataFrame:
    """The forecast for the last day whose outcome is known, with that outcome in `gone`."""
    last_day = filter_priced(listings).select(F.max("run_date")).first()[0]
    if last_day is None:
        return listings.select(
            *OFFER_KEYS, F.lit(False).alias("gone"), F.lit(0.0).alias("probability")
        ).limit(0)
    return _fit_and_predict(listings, last_day - timedelta(HORIZON_DAYS))


def forecast_delisting(listings: DataFrame, day: date) -> DataFrame:
    """The `probability` that each offer listed on `day` is gone a week later. Later rows have no say in it."""
    return _fit_and_predict(listings.filter(F.col("run_date") <= day), day).drop("gone")


def _fit_and_predict(listings: DataFrame, cutoff: date) -> DataFrame:
    """Logistic regression on the offers of every earlier day whose outcome was known by the cutoff.

    A history too short to show any outcome teaches nothing, and every offer then gets the probability 0.5.
    """
    is_example = F.col("run_date") <= cutoff - timedelta(HORIZON_DAYS)
    is_forecast = F.col("run_date") == cutoff
    states = materialize(_build_offer_states(listings).filter(is_example | is_forecast))

    described = RentLevels.fit(states).attach(states).select("*", _build_features())
    training = described.filter(is_example).select(
        "features", F.col("gone").cast("double").alias("label")
    )
    model = fit_cached(
        LogisticRegression(family="binomial", regParam=0.003, maxIter=25, tol=1e-4),
        training,
    )
    offers = described.filter(is_forecast)
    if model is None:
        return offers.select(*OFFER_KEYS, "gone", F.lit(0.5).alias("probability"))
    return model.transform(offers).select(
        *OFFER_KEYS, "gone", vector_to_array("probability")[1].alias("probability")
    )


def _build_offer_states(listings: DataFrame) -> DataFrame:
    """Each offer on each of its days: what was known about it then, and what became of it."""
    timeline = hashed_window(OFFER_KEYS).orderBy("day_no")
    days = daily_prices(listings).withColumn("day_no", F.unix_date("run_date"))
    states = days.withColumns(
        {
            "first_seen": F.min("run_date").over(timeline),
            "days_seen": F.count("*").over(timeline),
            "gone": F.count("*").over(
                timeline.rangeBetween(HORIZON_DAYS // 2 + 1, HORIZON_DAYS)
            )
            == 0,
        }
    )
    return states.join(
        get_site_date_ranges(filter_priced(listings)).drop("site_last_day"), "website"
    )


def _build_features() -> Column:
    """Small, cheap and long-listed offers go first. A new one with gaps is often a misreading of another."""
    age = F.date_diff("run_date", "first_seen")
    start_is_known = F.col("first_seen") > F.col("site_first_day")
    is_new = (start_is_known & (age == 0)).cast("int")
    gaps = sum(F.isnull(name).cast("int") for name in OFFER_KEYS)
    premium = clamp(F.log("price") - log_area() - F.col("rent_level"), -0.5, 0.5)
    bedrooms, *_ = room_counts()
    presence = F.col("days_seen") / (age + 1)
    known_age = F.when(start_is_known, F.log1p(age))
    return build_feature_vector(
        log_area(), bedrooms, premium, known_age, is_new, is_new * gaps, presence
    )
