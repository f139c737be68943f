"""Queries that store, promote, clean, import and export snapshots. Each writes to new scratch directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions import paths
from rentlake.operators import cleaning, ordering
from rentlake.operators.listings import project_listing
from rentlake.plans import extraction, imports, promotion, reruns, serving, validation
from rentlake.queries.inputs import (
    read_cards_for_parsing,
    create_raw_zone,
    read_listings,
)
from rentlake.schemas import CARD_POSITION_KEYS, LISTING_COLUMNS, SNAPSHOT_KEYS
from rentlake.scratch import create_scratch_folder
from rentlake.sources import exports, tables
from rentlake.sources.tables import read_table
from rentlake.sources.zones import (
    Zone,
    merge_schemas,
    read_snapshots,
    collect_snapshots,
    write_zone,
)


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing history, inferring the schema from the file."""
    return tables.scan_parquet(spark, f"{data_dir}/raw_listings.parquet")


def snapshot_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated file path of each snapshot in the listing history."""
    snapshots = read_listings(spark, data_dir).select(SNAPSHOT_KEYS).distinct()
    return snapshots.withColumn("path", paths.snapshot_path("raw", *SNAPSHOT_KEYS))


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every snapshot in a raw zone by website and run date."""
    raw_zone = create_raw_zone(spark, data_dir)
    return _align_to_zone_columns(
        raw_zone, read_snapshots(spark, raw_zone.root, raw_zone.snapshots())
    )


def write_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse listings from card texts, write them to a raw zone and read them back."""
    listings = project_listing(read_cards_for_parsing(spark, data_dir).drop("read_at"))
    snapshots = collect_snapshots(read_table(spark, data_dir, "card_texts"))
    return extraction.write_raw(
        listings, snapshots, create_scratch_folder(spark, "raw")
    ).read()


def write_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listing history to a processed zone and read it back."""
    listings = read_listings(spark, data_dir)
    return promotion.write_processed(
        listings, collect_snapshots(listings), create_scratch_folder(spark, "processed")
    ).read()


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history's listing columns to CSV and read them back."""
    path = f"{create_scratch_folder(spark, 'exports')}/csv"
    exports.export_csv(read_listings(spark, data_dir).select(LISTING_COLUMNS), path)
    return exports.read_csv_export(spark, path)


def export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history's listing columns to Parquet and read them back."""
    path = f"{create_scratch_folder(spark, 'exports')}/parquet"
    exports.export_parquet(read_listings(spark, data_dir).select(LISTING_COLUMNS), path)
    return exports.read_parquet_export(spark, path)


def promote_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every raw snapshot unchanged to the processed zone and return the promoted rows."""
    raw_zone = create_raw_zone(spark, data_dir)
    processed_root = create_scratch_folder(spark, "processed")
    return _align_to_zone_columns(
        raw_zone,
        promotion.promote_snapshots(
            spark, raw_zone.root, processed_root, raw_zone.snapshots()
        ),
    )


def promote_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim strings and drop empty rows, then write the result to a processed zone and read it back."""
    listings = read_listings(spark, data_dir)
    root = create_scratch_folder(spark, "processed")
    return promotion.write_processed(
        listings, collect_snapshots(listings), root, promotion.CLEANING_TRANSFORMS
    ).read()


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate listings and return the quarantined rows with the rules they violate."""
    scratch_dir = create_scratch_folder(spark, "validation")
    listings = read_listings(spark, data_dir)
    quarantine = validation.validate_listings(
        listings, f"{scratch_dir}/processed", f"{scratch_dir}/quarantine"
    )
    return quarantine.select("row_id", *SNAPSHOT_KEYS, "reasons")


def read_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot for each website, with its lag in days."""
    return serving.read_latest_snapshots(create_raw_zone(spark, data_dir))


def apply_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each snapshot with its latest successful rerun and return the raw zone's rows."""
    null_rerun_id = F.lit(None).cast("bigint").alias("rerun_id")
    listings = read_listings(spark, data_dir).select(
        null_rerun_id, *CARD_POSITION_KEYS, *LISTING_COLUMNS
    )
    raw_zone = write_zone(listings, create_scratch_folder(spark, "raw"))
    reruns.apply_reruns(
        raw_zone,
        read_table(spark, data_dir, "reruns"),
        read_table(spark, data_dir, "rerun_listings"),
    )
    return raw_zone.read()


def reconcile_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rerun with the snapshot it would replace."""
    inputs = (
        read_table(spark, data_dir, table)
        for table in ("raw_listings", "reruns", "rerun_listings")
    )
    return reruns.reconcile_reruns(*inputs)


def import_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the archive of dated Parquet files into one table with a fixed schema."""
    scratch_dir = create_scratch_folder(spark, "import")
    files = read_table(spark, data_dir, "snapshot_files")
    return imports.import_snapshot_files(
        files, f"{scratch_dir}/listings", f"{scratch_dir}/quarantine"
    ).read()


def import_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the collectors' CSV exports and return each record with typed values or a quarantine reason."""
    scratch_dir = create_scratch_folder(spark, "import")
    files = read_table(spark, data_dir, "csv_exports")
    listings, quarantine = imports.import_csv_exports(
        files, f"{scratch_dir}/listings", f"{scratch_dir}/quarantine"
    )
    records = listings.unionByName(quarantine, allowMissingColumns=True)
    return records.select("file_path", "record_no", "reason", *LISTING_COLUMNS)


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from every string column in the listing history."""
    return cleaning.trim_strings(read_listings(spark, data_dir))


def drop_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listings with a missing price, address, neighborhood or area."""
    listings = read_listings(spark, data_dir).select(
        "row_id", *SNAPSHOT_KEYS, *LISTING_COLUMNS
    )
    return cleaning.drop_empty(
        listings, "any", ["price", "address", "neighborhood", "area"]
    )


def union_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the listings for each website and run date, ordered by search, page and card position."""
    numbered = ordering.union_listings(read_listings(spark, data_dir))
    return numbered.select(
        *SNAPSHOT_KEYS,
        "listing_no",
        "row_id",
        "search_url",
        "page_no",
        "card_pos",
        *LISTING_COLUMNS,
    )


def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by promoted listings and page reloads from each snapshot."""
    return cleaning.dedupe_listings(read_listings(spark, data_dir))


def _align_to_zone_columns(zone: Zone, rows: DataFrame) -> DataFrame:
    """Align rows read with an inferred schema to the zone's column order, even if no files were read."""
    return merge_schemas([zone.read([]), rows])
