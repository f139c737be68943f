"""Impute missing floor areas in listings."""

import math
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
    log_amount,
    log_area,
    room_counts,
)
from rentlake.operators.offers import dedupe_by_row_id
from rentlake.scratch import materialize

_INPUT_COLUMNS = [
    "price",
    "condominium",
    "neighborhood",
    "bedrooms",
    "bathrooms",
    "garage",
]


@dataclass(frozen=True)
class AreaModel:
    """Linear regression of log area on the area implied by the rent at local rates, the fee and the room counts."""

    levels: RentLevels
    regression: LinearRegressionModel

    @classmethod
    def fit(cls, listings: DataFrame) -> Self | None:
        """Fit on listings with a positive area, deduplicated across days. Return None if there are none."""
        examples = materialize(
            listings.filter(F.col("area") > 0)
            .select("area", *_INPUT_COLUMNS)
            .distinct()
        )
        levels = RentLevels.fit(examples)
        weight = F.when(log_area().isNotNull(), 1.0).otherwise(1e-4)
        training_df = _with_features(examples, levels).select(
            "features", F.log("area").alias("label"), weight.alias("weight")
        )
        regression = fit_cached(
            LinearRegression(weightCol="weight", regParam=1e-4, solver="normal"),
            training_df,
        )
        return regression and cls(levels, regression)

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add `predicted_area`, which is finite and positive even if all inputs are null."""
        estimate = clamped_exp(F.col("prediction")).alias("predicted_area")
        return self.regression.transform(_with_features(listings, self.levels)).select(
            *listings.columns, estimate
        )


def impute_area(listings: DataFrame) -> DataFrame:
    """Return the latest day's rows with `filled_area`: the reported area, or a prediction trained on earlier days."""
    latest_date = F.lit(listings.select(F.max("run_date")).first()[0])
    latest = dedupe_by_row_id(
        listings.filter(F.col("run_date") == latest_date), "area", *_INPUT_COLUMNS
    )
    if model := AreaModel.fit(listings.filter(F.col("run_date") < latest_date)):
        predictions = model.predict(latest)
    else:
        predictions = latest.withColumn(
            "predicted_area", F.lit(None).cast("double")
        ).limit(0)
    reported_area = F.when(F.col("area") > 0, F.col("area"))
    return predictions.select(
        "row_id",
        "area",
        reported_area.isNull().alias("imputed"),
        "predicted_area",
        F.coalesce(reported_area, "predicted_area").alias("filled_area"),
    )


def _with_features(listings: DataFrame, levels: RentLevels) -> DataFrame:
    implied_log_area = log_amount("price") - F.col("rent_level")
    # An implausibly large implied area indicates a sale price, which says nothing about the actual area.
    plausible_log_area = F.when(
        implied_log_area.between(*map(math.log, PLAUSIBLE_AREA)), implied_log_area
    )
    return levels.attach(listings).select(
        "*",
        build_feature_vector(
            plausible_log_area, log_amount("condominium"), *room_counts()
        ),
    )
