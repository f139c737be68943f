"""Feature engineering shared by the listing models: input sanitization and local rent levels."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.locations import extract_city
from rentlake.functions.text import normalize_text
from rentlake.scratch import materialize

# For rental homes, areas outside this range are mostly parsing errors, such as '45,5' parsed as 5.
PLAUSIBLE_AREA = (10, 800)
_MAX_ROOMS = 12

# Smoothing weight: at this row count, a location's own median has the same weight as its parent region's level.
_PRIOR_ROWS = 2


def log_area() -> Column:
    """Return the log of `area`, or null if it is outside the plausible range."""
    return F.when(F.col("area").between(*PLAUSIBLE_AREA), F.log("area"))


def log_amount(col_name: str) -> Column:
    """Return the log of a column if its value is finite and positive, otherwise null."""
    return F.when(F.col(col_name) < float("inf"), F.log(col_name))


def room_counts() -> list[Column]:
    """Return the bedroom, bathroom and parking space counts, with out-of-range values set to null."""
    return [
        F.when(F.col(name).between(0, _MAX_ROOMS), F.col(name))
        for name in ("bedrooms", "bathrooms", "garage")
    ]


def clamp(column: Column, low: float, high: float) -> Column:
    """Clamp a column to the given range, preserving nulls."""
    return F.when(column < low, low).when(column > high, high).otherwise(column)


def clamped_exp(exponent: Column) -> Column:
    """Compute the exponential, clamping the exponent to prevent overflow and underflow."""
    return F.exp(F.least(F.greatest(exponent, F.lit(-700)), F.lit(700)))


def build_feature_vector(*columns: Column) -> Column:
    """Assemble the `features` vector. Nulls are zero-filled and flagged so a model can learn from missing values."""
    values = [column.cast("double") for column in columns]
    null_flags = [value.isNull().cast("double") for value in values]
    return array_to_vector(F.array(*map(F.zeroifnull, values), *null_flags)).alias(
        "features"
    )


def fit_cached(estimator: Estimator, train_df: DataFrame) -> Model | None:
    """Fit the estimator, caching the training data to avoid recomputation. Return None if the data is empty."""
    train_df.persist()
    try:
        return estimator.fit(train_df) if train_df.count() else None
    finally:
        train_df.unpersist()


@dataclass(frozen=True)
class RentLevels:
    """Median log rent per square meter by neighborhood, by city and `overall`."""

    medians: DataFrame
    overall: float

    @classmethod
    def fit(cls, listings: DataFrame) -> Self:
        """Compute the medians. Log rents are rounded to two decimals to keep cardinality low even in large groups."""
        log_rent = F.rint(100 * (log_amount("price") - log_area())) / 100
        rents = listings.withColumns(
            {**_location_columns(), "log_rent": log_rent}
        ).dropna(subset="log_rent")
        medians = materialize(
            rents.rollup("city", "place").agg(
                F.count("*").alias("rows"), F.median("log_rent").alias("median")
            )
        )
        overall = medians.filter(F.col("city").isNull()).first()
        return cls(medians, overall["median"] if overall else 0.0)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add `rent_level`: the neighborhood median, shrunk toward the city level more strongly for small samples."""
        city_medians = self.medians.filter(F.col("place").isNull())
        enriched_df = df.withColumns(
            {**_location_columns(), "rent_level": F.lit(self.overall)}
        )
        prior = F.col("rent_level")
        row_count = F.col("rows")
        smoothed = F.coalesce(
            (row_count * F.col("median") + _PRIOR_ROWS * prior)
            / (row_count + _PRIOR_ROWS),
            prior,
        )
        for join_key, medians in (("city", city_medians), ("place", self.medians)):
            enriched_df = enriched_df.join(
                medians.select(join_key, "rows", "median"), join_key, "left"
            )
            enriched_df = enriched_df.withColumn("rent_level", smoothed).drop(
                join_key, "rows", "median"
            )
        return enriched_df


def _location_columns() -> dict[str, Column]:
    place = F.coalesce(normalize_text("neighborhood"), F.lit(""))
    return {"city": extract_city(place), "place": place}
