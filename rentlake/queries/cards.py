"""Queries that parse card text."""

from pyspark.sql import Column, DataFrame, SparkSession

from rentlake.functions import numbers, text
from rentlake.operators import listings
from rentlake.queries.inputs import read_cards_for_parsing
from rentlake.schemas import CARD_POSITION_KEYS, LISTING_COLUMNS, SNAPSHOT_KEYS
from rentlake.scratch import create_scratch_folder
from rentlake.sources.tables import load_feature_rules, overwrite_table, read_table
from rentlake.spec import FULL_NUMBER_RULES


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from each card's address and neighborhood."""
    address = text.strip_text("address_text")
    neighborhood = text.strip_text("neighborhood_text")
    return _select_card_columns(
        spark, data_dir, address=address, neighborhood=neighborhood
    )


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rent from each card."""
    return _select_card_columns(
        spark, data_dir, price=numbers.parse_price("price_text")
    )


def parse_condominium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the condominium fee from each card."""
    return _select_card_columns(
        spark, data_dir, condominium=numbers.parse_condominium("condominium_text")
    )


def parse_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the floor area from each card."""
    return _select_card_columns(
        spark, data_dir, area=numbers.parse_area("features_text")
    )


def parse_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the number of bedrooms from each card."""
    return _select_card_columns(
        spark, data_dir, bedrooms=numbers.parse_bedrooms("features_text")
    )


def parse_bathrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the number of bathrooms from each card."""
    return _select_card_columns(
        spark, data_dir, bathrooms=numbers.parse_bathrooms("features_text")
    )


def parse_garage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the number of parking spaces from each card."""
    return _select_card_columns(
        spark, data_dir, garage=numbers.parse_garage("features_text")
    )


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's value for every feature in the `feature_patterns` table."""
    feature_rules = load_feature_rules(read_table(spark, data_dir, "feature_patterns"))
    return listings.extract_feature_values(
        read_table(spark, data_dir, "card_texts"), feature_rules
    )


def require_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards that have all five required elements."""
    return listings.require_elements(read_table(spark, data_dir, "card_texts"))


def require_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards with a parseable price."""
    return listings.require_price(read_table(spark, data_dir, "card_texts"))


def project_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert complete cards to typed listings."""
    return listings.project_listing(
        read_cards_for_parsing(spark, data_dir).drop("read_at")
    )


def parse_full_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert complete cards to typed listings, preserving millions, cents and decimal areas."""
    parsed = listings.project_listing(
        read_cards_for_parsing(spark, data_dir), FULL_NUMBER_RULES
    )
    return parsed.select("card_id", *SNAPSHOT_KEYS, *LISTING_COLUMNS)


def rejected_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected cards with all their text fields, and read each back with its first failure reason."""
    rejects = listings.rejected_cards(read_table(spark, data_dir, "card_texts"))
    quarantine = overwrite_table(
        rejects, f"{create_scratch_folder(spark, 'cards')}/quarantine"
    )
    return quarantine.select("card_id", *CARD_POSITION_KEYS, "price_text", "reason")


def _select_card_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "card_texts")
        .withColumns(columns)
        .select("card_id", *columns)
    )
