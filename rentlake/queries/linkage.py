"""Record linkage queries that match addresses and homes across websites."""

from pyspark.sql import DataFrame, SparkSession

from rentlake.linkage import addresses, homes
from rentlake.linkage.register import HomeRegistry
from rentlake.operators.batches import day_batches
from rentlake.queries.inputs import read_listings
from rentlake.scratch import create_scratch_folder
from rentlake.sources.versioned import VersionedTable


def normalize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each stored address and neighborhood into street, house number, district and city."""
    return addresses.normalize_locations(read_listings(spark, data_dir))


def similar_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of the same address within each neighborhood."""
    return addresses.similar_addresses(read_listings(spark, data_dir))


def cross_site_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the homes shared by each pair of websites and compare their asking rents."""
    return homes.compute_cross_site_overlap(read_listings(spark, data_dir))


def property_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each offer to a cluster of offers that describe the same home."""
    return homes.property_clusters(read_listings(spark, data_dir))


def property_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the home registry incrementally in two chronological batches and return each home's golden record."""
    registry = HomeRegistry(
        VersionedTable(spark, create_scratch_folder(spark, "homes"))
    )
    for batch in day_batches(read_listings(spark, data_dir), 2):
        registry.update(batch)
    return registry.homes()
