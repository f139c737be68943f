"""Evaluate models on held-out rows and check for data leakage."""

import math
from statistics import mean, median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rentlake.models.area import impute_area
from rentlake.models.delisting import backtest_delisting, forecast_delisting
from rentlake.models.rent import estimate_new_rents
from rentlake.models.segments import market_segments
from rentlake.queries import models
from rentlake.sources.tables import read_table
from tests.builders import day, make_dataframe, listing
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    read_rows,
    collect_tuples,
)


def median_relative_error(predictions, actuals) -> float:
    return median(
        abs(predicted - actual) / actual
        for predicted, actual in zip(predictions, actuals)
    )


def test_rent_model_beats_median_baseline_on_new_offers(spark, medium_dir):
    offers = run_duckdb_query(medium_dir, "upsert_current_offers")
    last_day = max(offer["last_seen"] for offer in offers)
    train_prices = [
        offer["first_price"]
        for offer in offers
        if (last_day - offer["first_seen"]).days >= 7
    ]
    prices, predictions = zip(
        *collect_tuples(
            models.rent_model(spark, medium_dir), "price", "predicted_price"
        )
    )
    assert len(prices) == len(offers) - len(train_prices)
    assert median_relative_error(predictions, prices) < 0.5 * median_relative_error(
        [median(train_prices)] * len(prices), prices
    )


def test_predicted_rents_are_finite_and_ignore_holdout_prices(spark, odd_dir):
    predictions = collect_rows(models.rent_model(spark, odd_dir).drop("price"))
    assert predictions and all(
        0 < row["predicted_price"] < math.inf for row in predictions
    )
    perturbed_price = F.col("price") * F.when(
        F.col("run_date") == day(24), 3
    ).otherwise(1)
    listings = read_table(spark, odd_dir, "raw_listings").withColumn(
        "price", perturbed_price
    )
    assert_same_rows(estimate_new_rents(listings).drop("price"), predictions)


def test_area_model_beats_median_baseline_on_latest_day(spark, medium_dir):
    median_area = median(
        row["area"] for row in read_rows(medium_dir, "raw_listings") if row["area"]
    )
    rows = collect_rows(models.impute_area(spark, medium_dir))
    assert all(
        row["filled_area"] == (row["area"] or row["predicted_area"]) for row in rows
    )
    areas, predictions = zip(
        *((row["area"], row["predicted_area"]) for row in rows if not row["imputed"])
    )
    assert median_relative_error(predictions, areas) < 0.5 * median_relative_error(
        [median_area] * len(areas), areas
    )


def test_predicted_areas_are_finite_and_ignore_holdout_areas(spark, odd_dir):
    predictions = collect_rows(
        models.impute_area(spark, odd_dir).select("row_id", "predicted_area")
    )
    assert predictions and all(
        0 < row["predicted_area"] < math.inf for row in predictions
    )
    masked_area = F.when(F.col("run_date") < day(24), F.col("area"))
    listings = read_table(spark, odd_dir, "raw_listings").withColumn(
        "area", masked_area
    )
    assert_same_rows(
        impute_area(listings).where("imputed").select("row_id", "predicted_area"),
        predictions,
    )


def test_delisting_forecast_ranks_delisted_offers_higher(spark, medium_dir):
    forecast = models.delisting_model(spark, medium_dir).toPandas()
    daily_prices = pd.DataFrame(run_duckdb_query(medium_dir, "daily_prices"))
    days_to_end = (
        pd.to_datetime(daily_prices.run_date).max()
        - pd.to_datetime(daily_prices.run_date)
    ).dt.days
    listed = set(daily_prices.offer[days_to_end == 14])
    still_listed = set(daily_prices.offer[days_to_end <= 6])
    assert (len(forecast), forecast.gone.sum()) == (
        len(listed),
        len(listed - still_listed),
    )

    pos_scores = forecast.probability[forecast.gone].values
    neg_scores = forecast.probability[~forecast.gone].values
    assert (1 + np.sign(pos_scores[:, None] - neg_scores).mean()) / 2 > 0.62


def test_delisting_forecast_ignores_rows_after_cutoff(spark, odd_dir):
    listings = read_table(spark, odd_dir, "raw_listings")
    extended_history = listings.union(
        listings.withColumn("run_date", F.date_sub("run_date", 21))
    )
    backtest = collect_rows(backtest_delisting(extended_history).drop("gone"))
    assert len({row["probability"] for row in backtest}) > 1
    assert_same_rows(forecast_delisting(extended_history, day(10)), backtest)


def test_delisting_probability_is_one_half_without_labeled_history(spark, odd_dir):
    assert set(
        collect_tuples(models.delisting_model(spark, odd_dir), "probability")
    ) == {(0.5,)}


def test_segments_are_compact_and_converged(spark, medium_dir):
    offers = models.market_segments(spark, medium_dir).toPandas()
    features = np.column_stack(
        [np.log(offers.price), np.log(offers.area), offers.bedrooms]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(offers.segment) == set(range(8))
    centroids = np.array(
        [features[offers.segment == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == offers.segment).mean() >= 0.97
    assert ((features - centroids[offers.segment]) ** 2).sum() <= 0.3 * (
        features**2
    ).sum()


@pytest.mark.parametrize("prices", [[1000.0], [1000.0, 2000.0]])
def test_identical_points_share_a_segment(spark, prices):
    rows = [
        listing(row_id, garage=row_id, price=price)
        for row_id, price in enumerate(prices * 3)
    ]
    assignments = collect_tuples(
        market_segments(make_dataframe(spark, "raw_listings", rows)), "price", "segment"
    )
    assert len(assignments) == len(rows)
    assert (
        len(set(assignments))
        == len({segment for _, segment in assignments})
        == len(prices)
    )


def test_field_classifier_has_high_recall_per_field(spark, medium_dir):
    predictions = collect_tuples(
        models.field_classifier(spark, medium_dir), "field_name", "predicted_field"
    )
    for field in {field for field, _ in predictions}:
        assert (
            mean(
                predicted == field
                for actual, predicted in predictions
                if actual == field
            )
            >= 0.97
        )
