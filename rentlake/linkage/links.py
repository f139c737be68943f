"""Link offers for the same home without comparing the offers pairwise.

Offers with the same address spelling and area always match if their prices fall in a band narrower than the allowed
ratio. They are grouped into a cell and only cells are compared, so a building with many similar units stays cheap.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.numbers import integer_divide
from rentlake.functions.text import normalize_text
from rentlake.linkage.addresses import (
    is_within_edit_distance,
    find_spelling_variants,
    cluster_spellings,
)
from rentlake.operators.relational import hashed_window
from rentlake.operators.sizing import transform_by_group_size
from rentlake.schemas import LISTING_TEXT_COLUMNS
from rentlake.scratch import materialize

# Offers can be linked only within a block.
BLOCKING_KEYS = ["neighborhood", "bedrooms", "digits"]
_SPELLING_KEYS = [*BLOCKING_KEYS, "address"]
CELL_KEYS = [*_SPELLING_KEYS, "area", "band"]

# For blocks with at most this many spellings, pairwise comparison is cheaper than building an index.
_SPELLING_COUNT_THRESHOLD = 24


@dataclass(frozen=True)
class LinkRule:
    """Tolerances for matching two offers. Neighborhood, bedrooms and address digits must match exactly."""

    address_edits: int = 2
    area_difference: int = 2
    price_ratio: tuple[int, int] = (11, 10)


DEFAULT_LINK_RULE = LinkRule()


def cell_columns(rule: LinkRule) -> dict[str, Column]:
    """Return the expressions for the derived columns in `CELL_KEYS`."""
    numerator, denominator = rule.price_ratio
    return {
        **{name: normalize_text(name) for name in LISTING_TEXT_COLUMNS},
        "digits": F.regexp_replace("address", "[^0-9]+", ""),
        "band": F.floor(F.log((numerator / denominator) ** 0.9, "price")),
    }


def aggregate_cells(keyed_offers: DataFrame) -> DataFrame:
    """Aggregate each cell to its minimum offer id (`node`), offer count (`offers`) and price range (`low`, `high`)."""
    return keyed_offers.groupBy(CELL_KEYS).agg(
        F.min("offer_id").alias("node"),
        F.count("*").alias("offers"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )


def link_cells(keyed_offers: DataFrame, rule: LinkRule) -> DataFrame:
    """Return edges (`block`, `a`, `b`) whose connected components are exactly the transitively linked cells."""
    cells = aggregate_cells(keyed_offers)
    return transform_by_group_size(
        keyed_offers.select(_SPELLING_KEYS).distinct(),
        BLOCKING_KEYS,
        small=lambda spellings: _link_by_spelling(cells, spellings, rule),
        hot=lambda spellings: _link_by_spelling_cluster(cells, spellings, rule),
        small_rows=_SPELLING_COUNT_THRESHOLD,
    )


def _link_by_spelling(
    cells: DataFrame, spellings: DataFrame, rule: LinkRule
) -> DataFrame:
    pairs = spellings.toDF(*BLOCKING_KEYS, "address_a").join(
        spellings.toDF(*BLOCKING_KEYS, "address_b"), BLOCKING_KEYS
    )
    variant_pairs = pairs.filter(
        (F.col("address_a") <= F.col("address_b"))
        & is_within_edit_distance(rule.address_edits)
    )
    return _link_by_area_and_price(
        _map_to_spelling_variants(cells, variant_pairs), cells, rule
    )


def _link_by_spelling_cluster(
    cells: DataFrame, spellings: DataFrame, rule: LinkRule
) -> DataFrame:
    """Link cells in blocks with many spellings by clustering the spellings first.

    The misspellings of a frequently listed address all match each other, so spelling is ignored within a cluster.
    Its cells with the same area and price band link to their minimum node, and only those leaders are compared.
    """
    variant_pairs = materialize(
        find_spelling_variants(spellings, BLOCKING_KEYS, rule.address_edits)
    )
    spelling_clusters = materialize(
        cluster_spellings(spellings, variant_pairs, BLOCKING_KEYS, rule.address_edits)
    )
    leader = F.min("node").over(
        hashed_window([*BLOCKING_KEYS, "family", "area", "band"])
    )
    members = cells.join(spelling_clusters, _SPELLING_KEYS).withColumn("leader", leader)
    leaders = members.groupBy(
        *BLOCKING_KEYS,
        F.col("family").alias("address"),
        "area",
        F.col("leader").alias("node")
    ).agg(F.min("low").alias("low"), F.max("high").alias("high"))
    cross_cluster_pairs = (
        variant_pairs.join(
            spelling_clusters.toDF(*BLOCKING_KEYS, "address_a", "family_a"),
            [*BLOCKING_KEYS, "address_a"],
        )
        .join(
            spelling_clusters.toDF(*BLOCKING_KEYS, "address_b", "family_b"),
            [*BLOCKING_KEYS, "address_b"],
        )
        .filter(F.col("family_a") != F.col("family_b"))
    )
    return (
        _build_edges(members, "leader", "node")
        .unionByName(_link_by_area_and_price(leaders, leaders, rule))
        .unionByName(
            _link_by_area_and_price(
                _map_to_spelling_variants(cells, cross_cluster_pairs), cells, rule
            )
        )
    )


def _map_to_spelling_variants(cells: DataFrame, variant_pairs: DataFrame) -> DataFrame:
    """Join cells to the pairs on `address_a` and replace their address with `address_b`."""
    joined = cells.join(
        variant_pairs.withColumnRenamed("address_a", "address"), _SPELLING_KEYS
    )
    return joined.withColumn("address", F.col("address_b"))


def _link_by_area_and_price(
    left: DataFrame, right: DataFrame, rule: LinkRule
) -> DataFrame:
    """Return edges between cells that share a spelling and contain offers within the area and price tolerances.

    This is a binned range join on area: each left row probes only the two bins that can contain a match.
    """
    bin_width = max(1, 2 * rule.area_difference)
    lower_bin = integer_divide(F.col("area") - rule.area_difference, bin_width)
    left_binned = left.withColumn(
        "stretch", F.explode(F.array(lower_bin, lower_bin + 1))
    )
    other = F.struct("node", "area", "low", "high").alias("other")
    right_binned = right.select(
        *_SPELLING_KEYS,
        integer_divide(F.col("area"), bin_width).alias("stretch"),
        other
    )
    numerator, denominator = rule.price_ratio
    matches = left_binned.join(right_binned, [*_SPELLING_KEYS, "stretch"]).filter(
        (F.abs(F.col("area") - F.col("other.area")) <= rule.area_difference)
        & (
            denominator * F.greatest("low", "other.low")
            <= numerator * F.least("high", "other.high")
        )
    )
    return _build_edges(matches, "node", "other.node")


def _build_edges(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    edges = df.select(
        F.xxhash64(*BLOCKING_KEYS).alias("block"),
        F.col(src_column).alias("a"),
        F.col(dst_column).alias("b"),
    )
    return edges.filter(F.col("a") != F.col("b"))
