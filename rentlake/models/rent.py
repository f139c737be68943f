"""Estimate an offer's fair rent from its location, area and room counts."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.models.features import (
    PLAUSIBLE_AREA,
    RentLevels,
    build_feature_vector,
    clamped_exp,
    fit_cached,
    log_area,
    room_counts,
)
from rentlake.operators.offers import summarize_offers
from rentlake.schemas import OFFER_KEYS
from rentlake.scratch import materialize


@dataclass(frozen=True)
class RentModel:
    """Model of log rent as the local rent level plus a linear function of log area and room counts."""

    levels: RentLevels
    regression: LinearRegressionModel

    @classmethod
    def fit(cls, offers: DataFrame) -> Self | None:
        """Train on offers with a positive `price`. Return None if there are no offers."""
        levels = RentLevels.fit(offers)
        label = F.log("price") - F.col("rent_level")
        # Sale prices and parsing errors are outliers relative to the local rent level, so they get near-zero weight.
        is_inlier = F.coalesce(
            F.abs(label - log_area()) < 1.5, F.exp(label).between(*PLAUSIBLE_AREA)
        )
        train_df = _with_features(offers, levels).select(
            "features",
            label.alias("label"),
            F.when(is_inlier, 1.0).otherwise(1e-4).alias("weight"),
        )
        regression = fit_cached(
            LinearRegression(weightCol="weight", regParam=1e-4, solver="normal"),
            train_df,
        )
        return regression and cls(levels, regression)

    def predict(self, offers: DataFrame) -> DataFrame:
        """Add `predicted_price`, which is finite and positive even for missing or unseen inputs."""
        estimate = clamped_exp(F.col("rent_level") + F.col("prediction")).alias(
            "predicted_price"
        )
        return self.regression.transform(_with_features(offers, self.levels)).select(
            *offers.columns, estimate
        )


def estimate_new_rents(listings: DataFrame, days: int = 7) -> DataFrame:
    """Return the initial and predicted price of offers first seen in the last `days` days, training on older offers."""
    offers = materialize(
        summarize_offers(listings).select(
            *OFFER_KEYS, "first_price", "first_seen", "last_seen"
        )
    )
    latest_date = offers.select(F.max("last_seen")).first()[0]
    is_new = F.date_diff(F.lit(latest_date), "first_seen") < days
    train_df, new_df = (
        offers.filter(cond).select(*OFFER_KEYS, F.col("first_price").alias("price"))
        for cond in (~is_new, is_new)
    )
    if model := RentModel.fit(train_df):
        return model.predict(new_df)
    return new_df.withColumn("predicted_price", F.lit(None).cast("double")).limit(0)


def _with_features(offers: DataFrame, levels: RentLevels) -> DataFrame:
    return levels.attach(offers).select(
        "*", build_feature_vector(log_area(), *room_counts())
    )
