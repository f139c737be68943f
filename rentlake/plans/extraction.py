"""Extract typed listings from captured result pages and write them to the raw zone."""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from rentlake.operators.listings import project_listing, rejected_cards
from rentlake.operators.pages import (
    explode_cards,
    get_latest_pages,
    parse_captures,
    materialize_parsed,
)
from rentlake.operators.pagination import count_results, filter_planned_pages
from rentlake.schemas import SEARCH_KEYS
from rentlake.scratch import ScratchTables
from rentlake.sources.zones import Snapshot, Zone, write_zone
from rentlake.spec import DEFAULT_SPEC, Spec


@dataclass(frozen=True)
class Extraction:
    """The stages of one extraction, all derived from the same parsed `pages` (one per website, run date and URL).

    If set, `known_counts` overrides the result counts on those pages, and searches missing from it are skipped.
    """

    pages: DataFrame
    searches: DataFrame
    spec: Spec = DEFAULT_SPEC
    known_counts: DataFrame | None = None

    @cached_property
    def counts(self) -> DataFrame:
        """The result and page counts from each search's first page."""
        if self.known_counts is not None:
            return self.known_counts
        return count_results(self.pages, self.searches, self.spec.paging)

    @cached_property
    def pages_read(self) -> DataFrame:
        """The captured pages within each search's expected page range."""
        return filter_planned_pages(self.pages, self.counts, self.spec.paging)

    @cached_property
    def cards(self) -> DataFrame:
        """Every card in `pages_read`, with its position and five text fields."""
        return explode_cards(self.pages_read, [*SEARCH_KEYS, "page_no"])

    @cached_property
    def listings(self) -> DataFrame:
        """The complete cards as typed listings."""
        return project_listing(self.cards, self.spec.rules)

    @cached_property
    def rejects(self) -> DataFrame:
        """The rejected cards, each with its first validation failure."""
        return rejected_cards(self.cards, self.spec.rules)


def extract(
    captures: DataFrame,
    searches: DataFrame,
    spec: Spec = DEFAULT_SPEC,
    selector_changes: DataFrame | None = None,
) -> Extraction:
    """Parse the captured HTML once for reuse by all stages. `selector_changes` overrides the selectors in `spec`."""
    return Extraction(
        materialize_parsed(
            get_latest_pages(parse_captures(captures, spec.selectors, selector_changes))
        ),
        searches,
        spec,
    )


def extract_listings(
    captures: DataFrame,
    searches: DataFrame,
    spec: Spec = DEFAULT_SPEC,
    selector_changes: DataFrame | None = None,
) -> DataFrame:
    """Return one row per complete card on a planned page, with its position and the eight listing columns."""
    return extract(captures, searches, spec, selector_changes).listings


def write_raw(
    listings: DataFrame, snapshots: Iterable[Snapshot], raw_root: str
) -> Zone:
    """Overwrite `snapshots` in the raw zone and return the zone. Snapshots without listings are left empty."""
    return write_zone(listings, raw_root, snapshots)


def write_extraction(
    extraction: Extraction,
    snapshots: set[Snapshot],
    raw_root: str,
    rejects_root: str | None = None,
) -> Zone:
    """Write an extraction's listings with `write_raw`, and its rejected cards to `rejects_root` if set.

    Pages are joined to their counts and exploded into cards only once, and both outputs are written concurrently.
    """
    if rejects_root is None:
        return write_raw(extraction.listings, snapshots, raw_root)
    spark = extraction.pages.sparkSession
    rules = extraction.spec.rules
    with ScratchTables(spark) as scratch, ThreadPoolExecutor(1) as pool:
        cards = scratch.store(extraction.cards)
        rejects_zone = Zone(spark, rejects_root)
        replace_rejects = inheritable_thread_target(spark)(rejects_zone.replace)
        rejects_future = pool.submit(
            replace_rejects,
            rejected_cards(cards, rules),
            rejects_zone.stored(snapshots),
        )
        raw_zone = write_raw(project_listing(cards, rules), snapshots, raw_root)
        rejects_future.result()
    return raw_zone
