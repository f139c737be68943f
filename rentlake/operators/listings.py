"""Parse a card's five text fields into the eight typed listing columns. Parsing requires no shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.numbers import (
    extract_features,
    find_number,
    parse_condominium,
    parse_price,
)
from rentlake.functions.text import strip_text
from rentlake.operators.relational import make_struct
from rentlake.schemas import CARD_FIELDS, CARD_TEXT_COLUMNS
from rentlake.spec import DEFAULT_RULES, NumberRule, ParsingRules


def listing_columns(rules: ParsingRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the expressions that derive each listing column from a card's text fields."""
    return {
        "price": parse_price("price_text", rules),
        "condominium": parse_condominium("condominium_text", rules),
        "address": strip_text("address_text"),
        "neighborhood": strip_text("neighborhood_text"),
        **extract_features("features_text", rules.features),
    }


def rejection_reason(rules: ParsingRules = DEFAULT_RULES) -> Column:
    """Return a card's first validation error ('missing_<field>' or 'unparsable_price'), or null if it is valid."""
    missing_reasons = [
        F.when(F.col(f"{field}_text").isNull(), f"missing_{field}")
        for field in rules.required
    ]
    return F.coalesce(
        *missing_reasons,
        F.when(parse_price("price_text", rules).isNull(), "unparsable_price"),
    )


def require_elements(
    cards: DataFrame, fields: Sequence[str] = tuple(CARD_FIELDS)
) -> DataFrame:
    """Keep cards that have an element, even an empty one, for each of `fields`."""
    return (
        cards.dropna(subset=[f"{field}_text" for field in fields]) if fields else cards
    )


def require_price(cards: DataFrame, rules: ParsingRules = DEFAULT_RULES) -> DataFrame:
    """Keep cards with a parsable price."""
    return cards.filter(parse_price("price_text", rules).isNotNull())


def project_listing(cards: DataFrame, rules: ParsingRules = DEFAULT_RULES) -> DataFrame:
    """Keep valid cards and replace their raw text columns with the parsed listing columns."""
    valid_cards = require_price(require_elements(cards, rules.required), rules)
    return valid_cards.withColumns(listing_columns(rules)).drop(*CARD_TEXT_COLUMNS)


def rejected_cards(cards: DataFrame, rules: ParsingRules = DEFAULT_RULES) -> DataFrame:
    """Return exactly the cards that `project_listing` drops, each with its rejection `reason`."""
    return cards.withColumn("reason", rejection_reason(rules)).filter(
        F.col("reason").isNotNull()
    )


def extract_feature_values(
    cards: DataFrame, feature_rules: Mapping[str, NumberRule]
) -> DataFrame:
    """Return one row per card and feature, with its value and a `matched` flag. Skip cards with null feature text."""
    cards_with_features = cards.filter(F.col("features_text").isNotNull())
    distinct_texts = cards_with_features.select(
        "card_id", strip_text("features_text").alias("text")
    ).distinct()
    feature_structs = [
        make_struct(
            feature_name=F.lit(name),
            found=find_number("text", rule),
            default=F.lit(rule.default),
        )
        for name, rule in feature_rules.items()
    ]
    feature_array = F.array(*feature_structs).cast(
        "array<struct<feature_name string, found bigint, default bigint>>"
    )
    return distinct_texts.select("card_id", F.inline(feature_array)).select(
        "card_id",
        "feature_name",
        F.coalesce("found", "default").alias("feature_value"),
        F.col("found").isNotNull().alias("matched"),
    )
