"""Shared query inputs."""

from pyspark.sql import DataFrame, SparkSession

from rentlake.operators.pagination import count_results, parse_first_page_titles
from rentlake.operators.sizing import repartition_small_scan
from rentlake.plans.extraction import Extraction, extract
from rentlake.scratch import create_scratch_folder
from rentlake.sources.tables import load_selectors, read_table
from rentlake.sources.zones import Zone, write_zone
from rentlake.spec import Spec


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full listing history."""
    return read_table(spark, data_dir, "raw_listings")


def read_cards_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all card texts, partitioned across cores for queries that run several regexes per card."""
    return repartition_small_scan(read_table(spark, data_dir, "card_texts"))


def load_spec(spark: SparkSession, data_dir: str) -> Spec:
    """Build a spec from the `selectors` table and the default settings."""
    return Spec(load_selectors(read_table(spark, data_dir, "selectors")))


def build_extraction(spark: SparkSession, data_dir: str) -> Extraction:
    """Build the extraction for all captured pages."""
    captures = read_table(spark, data_dir, "page_captures")
    searches = read_table(spark, data_dir, "searches")
    return extract(captures, searches, load_spec(spark, data_dir))


def get_first_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result and page counts derived from the first page, per search and day."""
    captures = read_table(spark, data_dir, "page_captures")
    searches = read_table(spark, data_dir, "searches")
    return count_results(
        parse_first_page_titles(captures, searches, load_spec(spark, data_dir)),
        searches,
    )


def create_raw_zone(spark: SparkSession, data_dir: str) -> Zone:
    """Write the listing history as a zone in a new scratch folder."""
    return write_zone(
        read_listings(spark, data_dir), create_scratch_folder(spark, "raw")
    )
