"""Address normalization and fuzzy address matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions import locations
from rentlake.functions.text import (
    empty_to_null,
    fold_text,
    is_blank,
    normalize_text,
    trigrams,
)
from rentlake.linkage.candidates import generate_candidate_pairs
from rentlake.operators.relational import make_struct, hashed_window
from rentlake.schemas import LISTING_TEXT_COLUMNS


def normalize_locations(listings: DataFrame) -> DataFrame:
    """Build a lookup table from each raw address and neighborhood to a street, house number, district and city.

    The parsed fields are lowercased, trimmed and stripped of accents. Missing fields are null.
    """
    raw_locations = listings.groupBy(LISTING_TEXT_COLUMNS).agg(
        F.count("*").alias("row_count")
    )
    folded = raw_locations.withColumns(
        {
            "folded_address": fold_text("address"),
            "folded_place": fold_text("neighborhood"),
        }
    )
    return folded.select(
        *LISTING_TEXT_COLUMNS,
        empty_to_null(locations.extract_street("folded_address")).alias("street"),
        empty_to_null(locations.house_number("folded_address")).alias("house_number"),
        empty_to_null(locations.extract_district("folded_place")).alias("district"),
        empty_to_null(locations.extract_city("folded_place")).alias("city"),
        "row_count",
    )


def similar_addresses(listings: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return all address pairs within a neighborhood whose trigram Jaccard similarity is at least `threshold`."""
    raw_addresses = (
        listings.select(LISTING_TEXT_COLUMNS)
        .filter(~is_blank("neighborhood"))
        .distinct()
    )
    normalized = raw_addresses.select(
        normalize_text("neighborhood").alias("neighborhood"),
        normalize_text("address").alias("text"),
    )
    # The epsilon prevents floating-point error from truncating a product that should be an exact integer.
    max_missing_tokens = (F.size("tokens") * (1 - threshold) + 1e-6).cast("int")
    pairs = generate_candidate_pairs(
        normalized.distinct().withColumn("tokens", trigrams("text")),
        ["neighborhood"],
        max_missing_tokens,
    )
    intersection_size = F.size(F.array_intersect("a.tokens", "b.tokens"))
    similarity = F.try_divide(
        intersection_size, F.size("a.tokens") + F.size("b.tokens") - intersection_size
    )
    return pairs.filter(similarity >= threshold).select(
        "neighborhood", *_ordered_address_pair(), similarity.alias("similarity")
    )


def find_spelling_variants(
    addresses: DataFrame, blocking_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Return all pairs `address_a` < `address_b` in a block with a Levenshtein distance of at most `max_edits`."""
    # One edit removes at most three trigrams. Padding ensures that short addresses have enough trigrams.
    padded_trigrams = trigrams(F.format_string("  %s  ", "address"))
    texts = addresses.select(
        *blocking_keys, F.col("address").alias("text"), padded_trigrams.alias("tokens")
    )
    pairs = generate_candidate_pairs(texts, blocking_keys, F.lit(3 * max_edits))
    return pairs.select(*blocking_keys, *_ordered_address_pair()).filter(
        is_within_edit_distance(max_edits)
    )


def cluster_spellings(
    addresses: DataFrame,
    variant_pairs: DataFrame,
    blocking_keys: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Assign each address to a spelling cluster (`family`), given the pairs from `find_spelling_variants`.

    Each address maps to the spelling with the most variants among those within half of `max_edits`, including
    itself. Any two members of a cluster are therefore within `max_edits` of each other.
    """
    a, b = F.col("address_a"), F.col("address_b")
    symmetric_pairs = F.inline(
        F.array(make_struct(address=a, head=b), make_struct(address=b, head=a))
    )
    self_pairs = addresses.select(
        *blocking_keys, "address", F.col("address").alias("head")
    )
    candidates = (
        variant_pairs.filter(is_within_edit_distance(max_edits // 2))
        .select(*blocking_keys, symmetric_pairs)
        .unionByName(self_pairs)
    )
    scored = candidates.withColumn(
        "variants", F.count("*").over(hashed_window([*blocking_keys, "head"]))
    )
    return scored.groupBy(*blocking_keys, "address").agg(
        F.max_by("head", F.struct("variants", "head")).alias("family")
    )


def is_within_edit_distance(max_edits: int) -> Column:
    """Check whether the Levenshtein distance between `address_a` and `address_b` is at most `max_edits`."""
    return F.levenshtein("address_a", "address_b", max_edits) >= 0


def _ordered_address_pair() -> list[Column]:
    return [
        F.least("a.text", "b.text").alias("address_a"),
        F.greatest("a.text", "b.text").alias("address_b"),
    ]
