"""Streaming jobs that process page captures."""

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rentlake.audits.crawls import compute_crawl_progress
from rentlake.functions.paging import strip_page_markers
from rentlake.operators.pages import (
    CAPTURE_ORDER,
    get_latest_pages,
    parse_captures,
    parse_titles,
    materialize_parsed,
)
from rentlake.operators.relational import filter_newer_rows
from rentlake.plans.extraction import Extraction
from rentlake.schemas import PAGE_KEYS, SEARCH_KEYS, SNAPSHOT_KEYS
from rentlake.scratch import ScratchTables
from rentlake.sources.partitioned import PartitionedTable, collect_partitions
from rentlake.sources.tables import empty_table
from rentlake.sources.update_log import UpdateLog
from rentlake.sources.zones import Zone
from rentlake.spec import DEFAULT_SPEC, Spec
from rentlake.streaming.job import StreamJob

_BUCKET_KEYS = [*SNAPSHOT_KEYS, "bucket"]


@dataclass(frozen=True)
class _PageJob(StreamJob):
    """Parses HTML once, on ingestion, and stores the result partitioned by website, run date and search bucket.

    A batch reads only the buckets its pages belong to, and writes nothing if it has no newer captures. The
    number of `buckets` must not change for a given `root`.
    """

    table = "page_captures"

    searches: DataFrame
    spec: Spec = DEFAULT_SPEC
    buckets: int = 16

    @abstractmethod
    def _parse(self, captures_df: DataFrame) -> DataFrame:
        """Extract the fields to store from each capture."""

    @abstractmethod
    def _publish(
        self,
        updates_df: DataFrame,
        existing_df: DataFrame,
        partitions: set[tuple],
        batch_id: int,
    ) -> None:
        """Update the results with the pages in `updates_df`. `existing_df` holds the pages already in their buckets."""

    def _stages(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"pages": stream_df.writeStream.foreachBatch(self._absorb)}

    def _bucket_of(self, url_col: str) -> Column:
        return F.pmod(
            F.xxhash64(strip_page_markers(url_col, self.spec.paging)),
            F.lit(self.buckets),
        ).alias("bucket")

    def _absorb(self, captures_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Pages are stored last, so a retry after an earlier failure still sees them as new."""
        with ScratchTables(captures_df.sparkSession) as scratch:
            parsed_df = materialize_parsed(
                get_latest_pages(self._parse(captures_df)).select(
                    "*", self._bucket_of("url")
                ),
                scratch.store,
            )
            pages_table = PartitionedTable(
                parsed_df.sparkSession,
                f"{self.root}/pages",
                parsed_df.schema,
                _BUCKET_KEYS,
            )
            updates_df, changed_partitions = parsed_df, collect_partitions(
                parsed_df, _BUCKET_KEYS
            )
            if existing_partitions := pages_table.stored(changed_partitions):
                updates_df = scratch.store(
                    filter_newer_rows(
                        parsed_df,
                        pages_table.read(existing_partitions),
                        PAGE_KEYS,
                        CAPTURE_ORDER,
                    )
                )
                changed_partitions = collect_partitions(updates_df, _BUCKET_KEYS)
            self._publish(
                updates_df,
                pages_table.read(existing_partitions & changed_partitions),
                changed_partitions,
                batch_id,
            )
            pages_table.append(updates_df)


@dataclass(frozen=True)
class ListingExtractionJob(_PageJob):
    """Incrementally maintains the raw zone `raw/` so that it matches a full extraction of all captures so far.

    Each snapshot is partitioned by bucket. A batch rebuilds the buckets with new or updated pages from the stored
    cards, which drops rows from superseded pages and adds rows that were waiting for their search's first page.
    """

    def result(self) -> DataFrame:
        """Return the listings in the raw zone."""
        empty_df = self._parse(empty_table(self.spark, self.table))
        raw_zone = Zone(
            self.spark,
            f"{self.root}/raw",
            Extraction(empty_df, self.searches, self.spec).listings.schema,
        )
        return raw_zone.read_existing(raw_zone.snapshots())

    def _parse(self, captures_df: DataFrame) -> DataFrame:
        return parse_captures(captures_df, self.spec.selectors)

    def _publish(
        self,
        updates_df: DataFrame,
        existing_df: DataFrame,
        partitions: set[tuple],
        batch_id: int,
    ) -> None:
        if partitions:
            extraction = Extraction(
                get_latest_pages(updates_df.unionByName(existing_df)),
                self.searches,
                self.spec,
            )
            listings_df = extraction.listings.select("*", self._bucket_of("search_url"))
            PartitionedTable(
                self.spark, f"{self.root}/raw", listings_df.schema, _BUCKET_KEYS
            ).replace(listings_df, partitions)


@dataclass(frozen=True)
class CrawlProgressJob(_PageJob):
    """Publishes crawl progress after every batch for searches with new or updated pages."""

    @property
    def log(self) -> UpdateLog:
        """The progress changelog. A null `total_pages` retracts a search whose latest first page has no result count."""
        return UpdateLog(self.spark, f"{self.root}/progress", SEARCH_KEYS)

    def result(self) -> DataFrame:
        """Return the latest progress for each search and run date that has a result count."""
        return self.log.current().dropna(subset="total_pages")

    def _parse(self, captures_df: DataFrame) -> DataFrame:
        return parse_titles(captures_df, self.spec.selectors)

    def _publish(
        self,
        updates_df: DataFrame,
        existing_df: DataFrame,
        partitions: set[tuple],
        batch_id: int,
    ) -> None:
        # A retried batch may find its pages already stored, in which case it has already published its progress.
        if self.log.has_batch(batch_id):
            return
        base_url = strip_page_markers("url", self.spec.paging).alias("family")
        related_df = existing_df.select("*", base_url).join(
            updates_df.select(*SNAPSHOT_KEYS, base_url),
            [*SNAPSHOT_KEYS, "family"],
            "left_semi",
        )
        pages_df = get_latest_pages(updates_df.unionByName(related_df.drop("family")))
        self.log.write(
            compute_crawl_progress(pages_df, self.searches, self.spec.paging), batch_id
        )


@dataclass(frozen=True)
class CaptureHealthJob(StreamJob):
    """Counts captures per website in sliding windows to detect blocking (`failed`) and slow delivery (`delayed`)."""

    table = "page_captures"

    window: str = "30 minutes"
    slide: str = "10 minutes"
    delayed_after_seconds: int = 3600

    @property
    def log(self) -> UpdateLog:
        """The changelog of windows updated by each batch."""
        return UpdateLog(
            self.spark, f"{self.root}/windows", ["website", "window_start"]
        )

    def result(self) -> DataFrame:
        """Return the current counts for each website and window."""
        return self.log.current()

    def _stages(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        delay_micros = F.unix_micros("stored_at") - F.unix_micros("fetched_at")
        captures_df = stream_df.select(
            "capture_id",
            "website",
            "fetched_at",
            (delay_micros > self.delayed_after_seconds * 10**6).alias("is_delayed"),
            F.zeroifnull(F.octet_length("html")).alias("html_bytes"),
        )
        windows_df = (
            captures_df.dropDuplicates(["capture_id", "fetched_at"])
            .groupBy(
                "website",
                F.window("fetched_at", self.window, self.slide).alias("window_start"),
            )
            .agg(
                F.count("*").alias("captures"),
                F.count_if(F.col("html_bytes") == 0).alias("failed"),
                F.count_if("is_delayed").alias("delayed"),
                F.sum("html_bytes").alias("html_bytes"),
            )
            .withColumn("window_start", F.col("window_start.start"))
        )
        return {
            "windows": windows_df.writeStream.outputMode("update").foreachBatch(
                self.log.write
            )
        }
