"""Queries that replay a table through a streaming job, stopping and resuming it between batches."""

from pyspark.sql import DataFrame, SparkSession

from rentlake.operators.sizing import max_group_size
from rentlake.queries.inputs import load_spec
from rentlake.schemas import LISTING_COLUMNS, SNAPSHOT_KEYS
from rentlake.scratch import create_scratch_folder
from rentlake.sources.tables import read_table
from rentlake.spec import Spec
from rentlake.streaming.captures import (
    CaptureHealthJob,
    CrawlProgressJob,
    ListingExtractionJob,
)
from rentlake.streaming.cards import CardRoutingJob, CrawlSessionsJob
from rentlake.streaming.job import StreamJob
from rentlake.streaming.listings import NewOffersJob, PriceCutsJob, PromotionJob
from rentlake.streaming.replay import replay

_SEARCHES_PER_BUCKET = 200


def stream_extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listings from captures as they arrive and return the contents of the raw zone."""
    return _replay_job(
        spark, data_dir, ListingExtractionJob, *_load_page_job_args(spark, data_dir)
    )


def stream_crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which searches are fully captured, and the first missing page of each incomplete search."""
    return _replay_job(
        spark, data_dir, CrawlProgressJob, *_load_page_job_args(spark, data_dir)
    )


def stream_capture_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each website's page loads, failures and delays over 30-minute windows sliding every 10 minutes."""
    return _replay_job(spark, data_dir, CaptureHealthJob)


def stream_parse_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card exactly once, either as a typed listing or with its quarantine reason."""
    return _replay_job(spark, data_dir, CardRoutingJob).select(
        "card_id", *SNAPSHOT_KEYS, "reason", *LISTING_COLUMNS
    )


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each search's crawl activity, starting a new session after a gap of more than five minutes."""
    return _replay_job(spark, data_dir, CrawlSessionsJob)


def stream_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote rows as they arrive and return the contents of the processed zone."""
    return _replay_job(spark, data_dir, PromotionJob)


def stream_new_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one event per offer, based on its earliest row."""
    return _replay_job(spark, data_dir, NewOffersJob)


def stream_price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the days on which an offer's rent dropped by at least 5%."""
    return _replay_job(spark, data_dir, PriceCutsJob)


def _load_page_job_args(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Spec, int]:
    """Return the searches, the spec, and a bucket count sized for the website with the most searches."""
    searches = read_table(spark, data_dir, "searches")
    return (
        searches,
        load_spec(spark, data_dir),
        max_group_size(searches, ["website"]) // _SEARCHES_PER_BUCKET + 1,
    )


def _replay_job(
    spark: SparkSession, data_dir: str, job_type: type[StreamJob], *arguments: object
) -> DataFrame:
    folder = create_scratch_folder(spark, "stream")
    job = job_type(spark, f"{folder}/inbox", f"{folder}/job", *arguments)
    return replay(job, read_table(spark, data_dir, job.table))
