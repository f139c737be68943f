"""Entity resolution: cluster the offers that describe the same home."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions.text import normalize_text
from rentlake.linkage.components import connected_components
from rentlake.linkage.links import (
    CELL_KEYS,
    DEFAULT_LINK_RULE,
    LinkRule,
    cell_columns,
    aggregate_cells,
    link_cells,
)
from rentlake.operators.offers import filter_priced
from rentlake.operators.relational import join_null_safe
from rentlake.schemas import LISTING_TEXT_COLUMNS, OFFER_KEYS
from rentlake.scratch import materialize


def filter_linkable(listings: DataFrame) -> DataFrame:
    """Keep the listings with enough detail to identify a home."""
    return _filter_specific_addresses(listings).filter(F.col("area") > 0)


def property_clusters(
    listings: DataFrame, rule: LinkRule = DEFAULT_LINK_RULE
) -> DataFrame:
    """Run `cluster_offers` on a listing history, using each offer's minimum row id and minimum price."""
    offers = (
        filter_linkable(listings)
        .groupBy(OFFER_KEYS)
        .agg(F.min("row_id").alias("offer_id"), F.min("price").alias("price"))
    )
    return cluster_offers(offers, rule)


def cluster_offers(offers: DataFrame, rule: LinkRule = DEFAULT_LINK_RULE) -> DataFrame:
    """Assign each `offer_id` to a cluster of transitively linked offers, identified by its minimum offer id."""
    keyed_offers = materialize(
        offers.withColumns(cell_columns(rule)).select("offer_id", "price", *CELL_KEYS)
    )
    cells = aggregate_cells(keyed_offers).join(
        connected_components(link_cells(keyed_offers, rule)), "node", "left"
    )
    labelled_cells = materialize(
        cells.select(
            *CELL_KEYS,
            "node",
            "offers",
            F.coalesce("component", "node").alias("component")
        )
    )
    clusters = labelled_cells.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.sum("offers").alias("cluster_size")
    )
    clustered_cells = join_null_safe(labelled_cells, clusters, ["component"])
    return keyed_offers.join(clustered_cells, CELL_KEYS).select(
        "offer_id", "cluster_id", "cluster_size"
    )


def compute_cross_site_overlap(listings: DataFrame) -> DataFrame:
    """Count the homes shared by each pair of websites and compare their prices.

    Each home is first aggregated to its minimum price per website. Regardless of its row count, it then contributes
    only to the counts for its own websites, with the pairs generated locally in the task that holds it.
    """
    home_keys = [*LISTING_TEXT_COLUMNS, "area", "bedrooms"]
    raw_prices = (
        _filter_specific_addresses(listings)
        .groupBy("website", *home_keys)
        .agg(F.min("price").alias("price"))
    )
    normalized = raw_prices.withColumns(
        {name: normalize_text(name) for name in LISTING_TEXT_COLUMNS}
    )
    site_prices = normalized.groupBy("website", *home_keys).agg(
        F.min("price").alias("price")
    )
    homes = site_prices.groupBy(home_keys).agg(
        F.sort_array(F.collect_list(F.struct("website", "price"))).alias("sites")
    )
    # Include self-pairs to get each website's total home count in the same pass.
    pairs = homes.select("sites", F.posexplode("sites").alias("position", "a")).select(
        "a",
        F.explode(F.slice("sites", F.col("position") + 1, F.size("sites"))).alias("b"),
    )
    price_a = F.col("a.price")
    price_b = F.col("b.price")
    pair_stats = materialize(
        pairs.groupBy(
            F.col("a.website").alias("website_a"), F.col("b.website").alias("website_b")
        ).agg(
            F.count("*").alias("shared_homes"),
            F.count_if(price_a > price_b).alias("a_dearer"),
            F.count_if(price_b > price_a).alias("b_dearer"),
            F.exp(F.avg(F.log(price_a) - F.log(price_b))).alias("price_ratio"),
        )
    )
    is_self_pair = F.col("website_a") == F.col("website_b")
    site_totals = pair_stats.filter(is_self_pair).select("website_a", "shared_homes")
    jaccard = F.col("shared_homes") / (
        F.col("homes_a") + F.col("homes_b") - F.col("shared_homes")
    )
    return (
        pair_stats.filter(~is_self_pair)
        .join(site_totals.toDF("website_a", "homes_a"), "website_a")
        .join(site_totals.toDF("website_b", "homes_b"), "website_b")
        .withColumn("jaccard", jaccard)
        .select(
            "website_a",
            "website_b",
            "shared_homes",
            "jaccard",
            "a_dearer",
            "b_dearer",
            "price_ratio",
        )
    )


def _filter_specific_addresses(listings: DataFrame) -> DataFrame:
    """Keep priced listings that have a neighborhood, area, bedroom count and a digit in the address.

    An address without a digit is either a placeholder or just a street name.
    """
    return (
        filter_priced(listings)
        .dropna(subset=["neighborhood", "area", "bedrooms"])
        .filter(F.col("address").rlike("[0-9]"))
    )
