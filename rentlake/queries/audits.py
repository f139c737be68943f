"""Data quality queries for crawls, selectors, parsing rules and snapshots."""

from pyspark.sql import DataFrame, SparkSession

from rentlake.audits import crawls, parsing, selectors, snapshots
from rentlake.queries.inputs import (
    read_cards_for_parsing,
    get_first_page_counts,
    build_extraction,
    load_spec,
)
from rentlake.sources.parquet_archive import summarize_schema_drift
from rentlake.sources.tables import read_table


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reported results, pages planned and read, and cards accepted and rejected per search and day."""
    return crawls.run_summary(
        read_table(spark, data_dir, "page_captures"), build_extraction(spark, data_dir)
    )


def undercounted_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find searches truncated because a thousands separator caused their result count to be misparsed."""
    return crawls.find_undercounted_searches(get_first_page_counts(spark, data_dir))


def repeated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find result pages that duplicate an earlier page of the same search."""
    return crawls.find_duplicate_pages(build_extraction(spark, data_dir).pages_read)


def selector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each selector's match rate per website and day."""
    captures = read_table(spark, data_dir, "page_captures")
    changes = read_table(spark, data_dir, "selector_changes")
    return selectors.selector_health(
        captures, load_spec(spark, data_dir).selectors, changes
    )


def suggest_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest replacements for selectors that no longer match anything."""
    captures = read_table(spark, data_dir, "page_captures")
    changes = read_table(spark, data_dir, "selector_changes")
    return selectors.suggest_selectors(
        captures, load_spec(spark, data_dir).selectors, changes
    )


def lossy_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the default rules misparse or miss prices, fees and areas on each website."""
    return parsing.audit_lossy_parsing(read_cards_for_parsing(spark, data_dir))


def unread_text_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 most common text patterns that each field's regex fails to parse."""
    return parsing.find_unparsed_text_patterns(read_cards_for_parsing(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 random cards per website and outcome for manual review of the parser."""
    return parsing.audit_sample(read_table(spark, data_dir, "card_texts"))


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dated paths and size for every website and day, including missing snapshots."""
    return snapshots.build_snapshot_catalog(read_table(spark, data_dir, "raw_listings"))


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks, distinct values and ranges of every listing column per snapshot."""
    return snapshots.profile_snapshots(read_table(spark, data_dir, "raw_listings"))


def snapshot_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored data types of each listing column across the archive of dated files."""
    return summarize_schema_drift(read_table(spark, data_dir, "snapshot_files"))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot's size with recent snapshots of the same website."""
    return snapshots.volume_anomalies(read_table(spark, data_dir, "raw_listings"))
