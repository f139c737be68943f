"""Queries that extract data from captured pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.operators import pages, pagination
from rentlake.operators.batches import arrival_batches
from rentlake.plans import daily, extraction
from rentlake.plans.page_store import PageStore
from rentlake.queries.inputs import get_first_page_counts, build_extraction, load_spec
from rentlake.schemas import LISTING_COLUMNS, PAGE_KEYS, SEARCH_KEYS
from rentlake.scratch import create_scratch_folder
from rentlake.sources import exports, tables
from rentlake.sources.tables import read_table
from rentlake.sources.zones import collect_snapshots


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw page captures."""
    return tables.scan_pages(spark, f"{data_dir}/page_captures.parquet")


def parse_result_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page's title and the result count it reports, per search and day."""
    return get_first_page_counts(spark, data_dir).select(
        *SEARCH_KEYS, "title", "result_count"
    )


def page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of result pages per search and day."""
    return get_first_page_counts(spark, data_dir).select(
        *SEARCH_KEYS, "result_count", "total_pages"
    )


def plan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the URL of every expected result page per search and day."""
    return pagination.plan_pages(get_first_page_counts(spark, data_dir))


def match_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile planned and captured pages to find those that need refetching or were not planned."""
    captures = read_table(spark, data_dir, "page_captures")
    loaded_pages = pages.get_latest_pages(
        captures.dropna(subset="html").select(*PAGE_KEYS, *pages.CAPTURE_ORDER)
    )
    return pagination.match_pages(plan_pages(spark, data_dir), loaded_pages)


def explode_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode captured pages into one row per card, with the visible text of its five fields."""
    parsed = pages.parse_captures(
        read_table(spark, data_dir, "page_captures"),
        load_spec(spark, data_dir).selectors,
    )
    return pages.explode_cards(
        pages.materialize_parsed(pages.get_latest_pages(parsed)), PAGE_KEYS
    )


def select_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each list item's link text from generic web pages, along with the page's heading and ad text."""
    parsed = pages.select_text(
        read_table(spark, data_dir, "pages").select("page_id", "html"),
        page_fields={"heading": "<h1>", "ad_text": "ad"},
        card="<li>",
        card_fields={"link_text": "<a>"},
    )
    cards = pages.explode_cards(
        pages.materialize_parsed(parsed), ["page_id", "heading", "ad_text"]
    )
    return cards.select("page_id", "card_pos", "link_text", "heading", "ad_text")


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed listings into a raw zone and read them back. Rejected cards are written alongside the zone."""
    folder = create_scratch_folder(spark, "extraction")
    extracted = build_extraction(spark, data_dir)
    snapshots = collect_snapshots(read_table(spark, data_dir, "page_captures"))
    return extraction.write_extraction(
        extracted, snapshots, f"{folder}/raw", f"{folder}/rejects"
    ).read()


def extract_with_site_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed listings across site redesigns, using the selectors in effect for each site and day."""
    return extraction.extract_listings(
        read_table(spark, data_dir, "page_captures"),
        read_table(spark, data_dir, "searches"),
        load_spec(spark, data_dir),
        read_table(spark, data_dir, "selector_changes"),
    )


def extract_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all extracted listings through an undated CSV export and a Parquet export, and return both."""
    folder = create_scratch_folder(spark, "exports")
    exports.export_parquet(
        build_extraction(spark, data_dir).listings.select(LISTING_COLUMNS),
        f"{folder}/parquet",
    )
    parquet_df = exports.read_parquet_export(spark, f"{folder}/parquet")
    exports.export_csv(parquet_df, f"{folder}/csv")
    csv_df = exports.read_csv_export(spark, f"{folder}/csv")
    return csv_df.select(F.lit("csv").alias("file_format"), "*").unionByName(
        parquet_df.select(F.lit("parquet").alias("file_format"), "*")
    )


def run_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return its outcome for every website and day that has captures."""
    folder = create_scratch_folder(spark, "daily")
    captures = read_table(spark, data_dir, "page_captures")
    snapshots = collect_snapshots(captures)
    return daily.run_daily(
        captures,
        read_table(spark, data_dir, "searches"),
        daily.ZoneRoots(f"{folder}/raw", f"{folder}/processed"),
        websites={snapshot.website for snapshot in snapshots},
        run_dates={snapshot.run_date for snapshot in snapshots},
        spec=load_spec(spark, data_dir),
    )


def compact_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all captures into a page store in batches and return the capture retained for each page."""
    store = PageStore(spark, create_scratch_folder(spark, "page-store"))
    for batch in arrival_batches(read_table(spark, data_dir, "page_captures"), 2):
        store.merge(batch)
    return store.inventory()
