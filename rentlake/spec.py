"""Extraction configuration: a site's selectors, number patterns and pagination scheme."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from rentlake.schemas import CARD_FIELDS

# CSS classes that identify the title, a card and a card's five fields on a results page.
DEFAULT_SELECTORS = {
    "title": "Title-sc-1oqs0ed-0 kNcbvY",
    "card": "CardContainer-sc-1tt2vbg-5 fvuHxG",
    "price": "Price-sc-12dh9kl-3 geYYII",
    "condominium": "Expenses-sc-12dh9kl-1 iboaIF",
    "address": "LocationAddress-sc-ge2uzh-0 iylBOA postingAddress",
    "neighborhood": "LocationLocation-sc-ge2uzh-2 fziprF",
    "features": "PostingMainFeaturesBlock-sc-1uhtbxc-0 cHDgeO",
}


@dataclass(frozen=True)
class NumberRule:
    """A Java regex whose first group captures a number in Brazilian notation, with a default if nothing matches."""

    pattern: str
    type_name: str = "bigint"
    default: int | None = None


@dataclass(frozen=True)
class ParsingRules:
    """Rules for parsing card text into a listing, including the elements a valid card must have."""

    money: NumberRule
    features: Mapping[str, NumberRule]
    required: tuple[str, ...] = tuple(CARD_FIELDS)


# Patterns for amounts and counts on cards; `(?U)` lets `\s` match non-breaking spaces. Historical data was parsed
# with these patterns, so they remain the default even though they misparse millions, cents and decimal areas.
# They match only from the start of a number, which keeps matching time linear on long runs of digits.
DEFAULT_RULES = ParsingRules(
    money=NumberRule(r"(?U)R\$\s*([0-9]+\.*[0-9]+)", "double"),
    features={
        "area": NumberRule(r"(?U)(?<![0-9])([0-9]++)\s*+m²"),
        "bedrooms": NumberRule(r"(?U)(?<![0-9])([0-9]++)\s*+quarto"),
        "bathrooms": NumberRule(r"(?U)(?<![0-9])([0-9]++)\s*+ban[^\n]", default=1),
        "garage": NumberRule(r"(?U)(?<![0-9])([0-9]++)\s*+vaga"),
    },
)

# Full Brazilian notation: dots as thousands separators and a comma as the decimal separator.
_FULL_NUMBER_PATTERN = r"([0-9]++(?:\.[0-9]{3})*+(?:,[0-9]++)?)"
_NUMBER_BOUNDARY_PATTERN = r"(?<![0-9])(?!(?<=[0-9]\.)[0-9]{3}(?![0-9]))"
_FULL_AREA_RULE = NumberRule(
    rf"(?U){_NUMBER_BOUNDARY_PATTERN}{_FULL_NUMBER_PATTERN}\s*+m²", "double"
)
FULL_NUMBER_RULES = replace(
    DEFAULT_RULES,
    money=NumberRule(rf"(?U)R\$\s*{_FULL_NUMBER_PATTERN}", "double"),
    features={**DEFAULT_RULES.features, "area": _FULL_AREA_RULE},
)

RESULT_COUNT_RULE = NumberRule(r"([0-9]+)")
FULL_RESULT_COUNT_RULE = NumberRule(r"([0-9]+(?:\.[0-9]{3})*)")


@dataclass(frozen=True)
class Paging:
    """Pagination settings. Page n's URL is the search URL with `marker` and n inserted before the last `extension`."""

    page_size: int = 20
    marker: str = "-pagina-"
    extension: str = ".html"
    result_count: NumberRule = RESULT_COUNT_RULE


DEFAULT_PAGING = Paging()


@dataclass(frozen=True)
class Spec:
    """The complete configuration for an extraction.

    A selector is a space-separated list of CSS classes, all of which an element must have. It may also include a
    tag, written like `<li>`.
    """

    selectors: Mapping[str, str] = field(default_factory=DEFAULT_SELECTORS.copy)
    rules: ParsingRules = DEFAULT_RULES
    paging: Paging = DEFAULT_PAGING


DEFAULT_SPEC = Spec()
