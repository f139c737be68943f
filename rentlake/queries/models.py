"""Queries that train a model on the input tables and apply it."""

from pyspark.sql import DataFrame, SparkSession

from rentlake.models import area, delisting, fields, layout, rent, segments
from rentlake.queries.inputs import read_listings
from rentlake.sources.tables import read_table


def rent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asking rent and estimated fair rent of each offer first seen in the last week."""
    return rent.estimate_new_rents(read_listings(spark, data_dir))


def impute_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's listings with missing floor areas imputed by a model."""
    return area.impute_area(read_listings(spark, data_dir))


def delisting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted one-week delisting probability and actual outcome for offers from two weeks ago."""
    return delisting.backtest_delisting(read_listings(spark, data_dir))


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each offer to one of eight segments by rent, size and bedrooms."""
    return segments.market_segments(read_listings(spark, data_dir))


def field_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which field each of the latest day's card texts belongs to, based on its content."""
    return fields.classify_latest_texts(read_table(spark, data_dir, "card_texts"))


def learn_card_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the selectors for each website and day from its pages alone."""
    captures = read_table(spark, data_dir, "page_captures")
    cards = read_table(spark, data_dir, "card_texts")
    return layout.learn_card_layout(captures, cards)


def extract_with_learned_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed listings using only learned selectors, which also cover redesigns with no configured selectors."""
    return _extract_without_selectors(spark, data_dir, "page_captures")


def extract_after_relaunch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed listings from sites that changed all their class names and DOM structure at once."""
    return _extract_without_selectors(spark, data_dir, "relaunch_captures")


def _extract_without_selectors(
    spark: SparkSession, data_dir: str, captures: str
) -> DataFrame:
    tables = (
        read_table(spark, data_dir, table_name)
        for table_name in (captures, "searches", "card_texts")
    )
    return layout.extract_with_learned_layout(*tables)
