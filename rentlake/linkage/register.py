"""A persistent registry of resolved homes, updated incrementally as daily listings merge and split clusters."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.text import collapse_whitespace
from rentlake.linkage.homes import cluster_offers, filter_linkable
from rentlake.linkage.links import (
    BLOCKING_KEYS,
    DEFAULT_LINK_RULE,
    LinkRule,
    cell_columns,
)
from rentlake.operators.offers import last_price, summarize_offers
from rentlake.operators.relational import aggregate_sorted, join_null_safe
from rentlake.schemas import LISTING_TEXT_COLUMNS, OFFER_KEYS
from rentlake.scratch import ScratchTables
from rentlake.sources.versioned import VersionedTable, collect_buckets


@dataclass(frozen=True)
class HomeRegistry:
    """A mapping from every registered offer to the `home_id` of the home it describes.

    A home takes the id of its earliest registered offer, and offer ids never change. When homes merge, the oldest id
    survives; when a home splits, the cluster containing its earliest offer keeps the id. Offers with too little
    detail to link, such as those without a house number, are not registered.
    """

    table: VersionedTable
    rule: LinkRule = DEFAULT_LINK_RULE

    def update(self, listings: DataFrame) -> None:
        """Upsert a batch of listings, reading and writing only the buckets that contain its blocks."""
        with ScratchTables(self.table.spark) as scratch:
            incoming = scratch.store(self._sightings(listings))
            affected_buckets = collect_buckets(incoming)
            offers = (
                scratch.store(
                    _upsert_offers(incoming, self.table.read(affected_buckets))
                )
                if self.table.version()
                else incoming
            )
            self.table.commit(self._relinked(offers, scratch), affected_buckets)

    def offers(self) -> DataFrame:
        """Return each registered offer with its `home_id`."""
        return self.table.read().select("home_id", "offer_id", *OFFER_KEYS)

    def former_ids(self) -> DataFrame:
        """Map each `former_id` retired by a merge to its current `home_id`."""
        retired = self.table.read().filter(
            F.col("has_founded") & (F.col("offer_id") != F.col("home_id"))
        )
        return retired.select(F.col("offer_id").alias("former_id"), "home_id")

    def homes(self) -> DataFrame:
        """Return one row per home with its canonical attributes, latest rent and a summary of its listing history.

        Canonical attributes come from the top offer, ranked by completeness, address formatting, then listing duration.
        """
        address = F.col("address")
        ranking_key = F.struct(
            F.isnotnull("bathrooms").cast("int") + F.isnotnull("garage").cast("int"),
            (address == collapse_whitespace(address)) & address.rlike(r"\p{Ll}"),
            F.date_diff("last_seen", "first_seen"),
            "offer_id",
        )
        attributes = F.struct(*(name for name in OFFER_KEYS if name != "website"))
        homes = (
            self.table.read()
            .groupBy("home_id")
            .agg(
                F.max_by(attributes, ranking_key).alias("best"),
                last_price("last_price", "last_seen").alias("price"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.count("*").alias("offers"),
                F.size(F.collect_set("website")).cast("bigint").alias("websites"),
                (F.count_if("has_founded") - 1).alias("merged_homes"),
            )
        )
        flattened = homes.select(
            "home_id", "best.*", *homes.drop("home_id", "best").columns
        )
        return flattened.withColumns(
            {name: collapse_whitespace(name) for name in LISTING_TEXT_COLUMNS}
        )

    def _sightings(self, listings: DataFrame) -> DataFrame:
        """Summarize a batch into unlinked offers. They are bucketed by block, since a home never spans blocks."""
        derived_columns = cell_columns(self.rule)
        initial_columns = {
            "registered_in": F.lit(self.table.version() + 1),
            "home_id": F.lit(None).cast("bigint"),
            "linked_price": F.lit(None).cast("double"),
            "has_founded": F.lit(False),
            "block": F.xxhash64(
                *(derived_columns.get(name, name) for name in BLOCKING_KEYS)
            ),
        }
        offers = summarize_offers(filter_linkable(listings)).drop("first_price", "days")
        return offers.withColumns(initial_columns).select(
            "*", self.table.bucket_of("block")
        )

    def _relinked(self, offers: DataFrame, scratch: ScratchTables) -> DataFrame:
        """Assign each offer a `home_id`, relinking only the blocks with a new offer or a new lowest price."""
        is_changed = ~F.col("linked_price").eqNullSafe(F.col("lowest_price"))
        changed_blocks = offers.filter(is_changed).select("block").distinct()
        affected = join_null_safe(offers, changed_blocks, ["block"], "left_semi")
        unaffected = join_null_safe(offers, changed_blocks, ["block"], "left_anti")

        clusters = cluster_offers(
            affected.withColumnRenamed("lowest_price", "price"), self.rule
        )
        clustered = scratch.store(
            offers.drop("home_id").join(clusters.drop("cluster_size"), "offer_id")
        )
        home_ids = clustered.groupBy("cluster_id").agg(
            _earliest_offer_id().alias("home_id")
        )
        relinked = join_null_safe(clustered, home_ids, ["cluster_id"]).withColumns(
            {
                "linked_price": F.col("lowest_price"),
                "has_founded": F.col("has_founded")
                | (F.col("offer_id") == F.col("home_id")),
            }
        )
        return unaffected.unionByName(relinked.drop("cluster_id"))


def _upsert_offers(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge incoming offers into the existing ones, updating matches and inserting the rest."""
    return aggregate_sorted(
        incoming.unionByName(existing),
        [*OFFER_KEYS, "block", "bucket"],
        offer_id=_earliest_offer_id(),
        last_price=last_price("last_price", "last_seen"),
        **{
            name: F.min(name)
            for name in ("registered_in", "first_seen", "lowest_price")
        },
        **{
            name: F.max(name)
            for name in ("last_seen", "home_id", "linked_price", "has_founded")
        },
    )


def _earliest_offer_id() -> Column:
    return F.min_by("offer_id", F.struct("registered_in", "offer_id"))
