"""Parse amounts and counts from card and title text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlake.functions.text import empty_to_null, strip_text
from rentlake.spec import DEFAULT_RULES, RESULT_COUNT_RULE, NumberRule, ParsingRules


def is_finite(number: Column | str) -> Column:
    """Return whether the number is neither infinite nor NaN, or null for null input."""
    return F.abs(number) < float("inf")


def find_number(text: Column | str, rule: NumberRule) -> Column:
    """Extract the number from the rule's first match, or null if there is no match or the cast fails."""
    raw_number = F.regexp_extract(text, rule.pattern, 1)
    normalized = F.replace(F.replace(raw_number, F.lit(".")), F.lit(","), F.lit("."))
    return empty_to_null(normalized).try_cast(rule.type_name)


def parse_number(text: Column | str, rule: NumberRule) -> Column:
    """Parse a number using the rule, falling back to the rule's default."""
    return F.coalesce(find_number(text, rule), F.lit(rule.default).cast(rule.type_name))


def parse_price(text: Column | str, rules: ParsingRules = DEFAULT_RULES) -> Column:
    """Parse the monthly rent from text like 'R$ 1.500'."""
    return parse_number(text, rules.money)


def parse_condominium(
    text: Column | str, rules: ParsingRules = DEFAULT_RULES
) -> Column:
    """The building fee in a text like 'R$ 350 Condomínio'."""
    return parse_number(text, rules.money)


def extract_features(
    text: Column | str, features: Mapping[str, NumberRule]
) -> dict[str, Column]:
    """Return one column per feature, each parsed independently from the same stripped text."""
    return {
        name: parse_number(strip_text(text), rule) for name, rule in features.items()
    }


def parse_area(text: Column | str, rules: ParsingRules = DEFAULT_RULES) -> Column:
    """Parse the area in square metres from feature text."""
    return parse_number(strip_text(text), rules.features["area"])


def parse_bedrooms(text: Column | str, rules: ParsingRules = DEFAULT_RULES) -> Column:
    """Parse the number of bedrooms from feature text."""
    return parse_number(strip_text(text), rules.features["bedrooms"])


def parse_bathrooms(text: Column | str, rules: ParsingRules = DEFAULT_RULES) -> Column:
    """Parse the number of bathrooms from feature text. The default rules assume one if none is listed."""
    return parse_number(strip_text(text), rules.features["bathrooms"])


def parse_garage(text: Column | str, rules: ParsingRules = DEFAULT_RULES) -> Column:
    """Parse the number of parking spaces from feature text."""
    return parse_number(strip_text(text), rules.features["garage"])


def parse_result_count(
    title: Column | str, rule: NumberRule = RESULT_COUNT_RULE
) -> Column:
    """Parse the result count from a page title."""
    return parse_number(title, rule)


def integer_divide(number: Column, divisor: int) -> Column:
    """Perform integer division, which unlike `/` is exact for all 64-bit integers."""
    return F.call_function("div", number, F.lit(divisor))


def array_median(numbers: Column | str) -> Column:
    """Return the median of a small array, or null if it is empty."""
    sorted_values = F.sort_array(numbers)
    size = F.array_size(numbers)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1)) / 2
        + F.get(sorted_values, F.shiftright(size, 1)) / 2
    )
