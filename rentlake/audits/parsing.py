"""Quality checks for the card parsing rules. Redelivered cards are counted once in every report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions.text import collapse_whitespace, strip_text
from rentlake.operators.listings import listing_columns, rejection_reason
from rentlake.operators.relational import make_struct, top_n_per_group
from rentlake.spec import DEFAULT_RULES, FULL_NUMBER_RULES, ParsingRules

_LOSSY_FIELDS = ["price", "condominium", "area"]


def audit_lossy_parsing(cards: DataFrame) -> DataFrame:
    """Compare the values parsed by the default and full-number rules, per website and field."""
    default = listing_columns(DEFAULT_RULES)
    full = listing_columns(FULL_NUMBER_RULES)
    parsed_cols = [
        make_struct(default=default[name], full=full[name]).alias(name)
        for name in _LOSSY_FIELDS
    ]
    pairs = [
        make_struct(
            field_name=F.lit(name),
            default=F.col(name)["default"].cast("double"),
            full=F.col(name)["full"],
        )
        for name in _LOSSY_FIELDS
    ]
    compared = (
        cards.select("card_id", "website", *parsed_cols)
        .distinct()
        .select("website", F.inline(F.array(*pairs)))
    )
    default_value = F.col("default")
    full_value = F.col("full")
    return compared.groupBy("website", "field_name").agg(
        F.count("*").alias("cards"),
        F.count_if(default_value == full_value).alias("agree"),
        F.count_if(default_value != full_value).alias("misread"),
        F.count_if(default_value.isNotNull() & full_value.isNull()).alias(
            "only_default"
        ),
        F.count_if(default_value.isNull() & full_value.isNotNull()).alias("only_full"),
        F.count_if(default_value.isNull() & full_value.isNull()).alias("neither"),
    )


def find_unparsed_text_patterns(
    cards: DataFrame, rules: ParsingRules = DEFAULT_RULES, top_n: int = 20
) -> DataFrame:
    """Return the most common text patterns that each field's regex fails to match, with digit runs masked as 9."""
    features = strip_text("features_text")
    parse_inputs = {
        "price": (F.col("price_text"), rules.money),
        "condominium": (F.col("condominium_text"), rules.money),
        **{name: (features, rule) for name, rule in rules.features.items()},
    }
    unparsed_cols = [
        make_struct(
            field_name=F.lit(name), text=F.when(~text.rlike(rule.pattern), text)
        )
        for name, (text, rule) in parse_inputs.items()
    ]
    unparsed = cards.select(
        "card_id", "website", F.inline(F.array(*unparsed_cols))
    ).filter(F.col("text").isNotNull())
    masked_text = collapse_whitespace(F.regexp_replace("text", "[0-9]+", "9"))
    patterns = unparsed.select(
        "card_id", "website", "field_name", masked_text.alias("shape")
    ).distinct()
    pattern_counts = patterns.groupBy("field_name", "shape").agg(
        F.count("*").alias("cards"), F.count_distinct("website").alias("websites")
    )
    top_patterns = top_n_per_group(
        pattern_counts, ["field_name"], [F.desc("cards"), "shape"], top_n
    )
    return top_patterns.select("field_name", "place", "shape", "cards", "websites")


def audit_sample(
    cards: DataFrame, rules: ParsingRules = DEFAULT_RULES, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to `size` cards per website and outcome ('kept' or the rejection reason).

    Cards are ranked by a seeded hash of their id, so the sample does not depend on row order.
    """
    stratum_keys = ["website", "outcome"]
    outcome = F.coalesce(rejection_reason(rules), F.lit("kept"))
    outcomes = cards.select("card_id", "website", outcome.alias("outcome")).distinct()
    sampled = top_n_per_group(
        outcomes, stratum_keys, [F.xxhash64(F.lit(seed), "card_id"), "card_id"], size
    )
    stratum_sizes = outcomes.groupBy(stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    return sampled.join(stratum_sizes, stratum_keys).select(
        "card_id", *stratum_keys, "stratum_size"
    )
