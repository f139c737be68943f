"""A page store that deduplicates refetched and redelivered captures to one per page."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlake.operators.pages import CAPTURE_ORDER
from rentlake.operators.relational import keep_last, filter_newer_rows
from rentlake.operators.sizing import broadcast_if_fits, fits_broadcast
from rentlake.schemas import PAGE_KEYS, SNAPSHOT_KEYS, SNAPSHOT_SCHEMA
from rentlake.scratch import ScratchTables
from rentlake.sources.parquet import parquet_writer
from rentlake.sources.zones import Snapshot, Zone, collect_snapshots

_PAGE_SCHEMA = f"{SNAPSHOT_SCHEMA}, url string, capture_id bigint, fetched_at timestamp, is_loaded boolean, html string"
_CAPTURE_PRIORITY = ["is_loaded", *CAPTURE_ORDER]


@dataclass(frozen=True)
class PageStore:
    """Stores deduplicated captures in the `pages/` zone under `root` and logs all merged capture IDs in `attempts/`."""

    spark: SparkSession
    root: str
    pages_per_file: int = 10_000

    @property
    def pages(self) -> Zone:
        """The deduplicated captures, which can replace the full captures table in any extraction."""
        return Zone(self.spark, f"{self.root}/pages", StructType.fromDDL(_PAGE_SCHEMA))

    def merge(self, captures: DataFrame) -> None:
        """Upsert the latest successful capture of each page, or the latest capture if none succeeded.

        Captures are ranked without their HTML. New ones are appended, then only snapshots with superseded captures
        are rewritten. The merge is idempotent and independent of batch order. If it is interrupted between the
        append and the rewrite, retrying the same call completes it.
        """
        flagged = captures.withColumn("is_loaded", F.col("html").isNotNull()).select(
            self.pages.schema.names
        )
        with ScratchTables(self.spark) as scratch:
            incoming = scratch.store(flagged.drop("html"))
            parquet_writer(incoming.select(*PAGE_KEYS, "capture_id"), "append").save(
                f"{self.root}/attempts"
            )
            existing_snapshots = self.pages.stored(collect_snapshots(incoming))
            existing = self.pages.read(existing_snapshots).drop("html")
            updates = scratch.store(
                filter_newer_rows(
                    keep_last(incoming, PAGE_KEYS, _CAPTURE_PRIORITY),
                    existing,
                    PAGE_KEYS,
                    _CAPTURE_PRIORITY,
                )
            )
            if not updates.isEmpty():
                self.pages.append(
                    self._with_html(flagged, updates, existing, scratch),
                    rebalance=False,
                )
            if existing_snapshots:
                self._drop_displaced(existing_snapshots, scratch)

    def inventory(self) -> DataFrame:
        """Return each page's stored capture, HTML size in bytes, and number of distinct captures seen."""
        attempt_log = self.spark.read.parquet(f"{self.root}/attempts")
        attempts = attempt_log.groupBy(PAGE_KEYS).agg(
            F.count_distinct("capture_id").alias("attempts")
        )
        stored = self.pages.read(self.pages.snapshots()).withColumn(
            "html_bytes", F.octet_length("html").cast("bigint")
        )
        return stored.drop("is_loaded", "html").join(attempts, PAGE_KEYS)

    def _with_html(
        self,
        captures: DataFrame,
        updates: DataFrame,
        existing: DataFrame,
        scratch: ScratchTables,
    ) -> DataFrame:
        """Return the full rows for `updates`, using one shuffle to deduplicate them and partition them into files.

        If `updates` is too large to broadcast, the HTML of discarded captures is also shuffled, but only once.
        `file_counts` is safe to broadcast because `collect_snapshots` has already checked the number of snapshots.
        """
        if fits_broadcast(updates.select("capture_id")):
            captures = captures.join(
                F.broadcast(updates.select("capture_id")), "capture_id", "left_semi"
            )
        file_counts = scratch.store(
            updates.groupBy(SNAPSHOT_KEYS).agg(
                F.ceil(F.count("*") / self.pages_per_file).alias("files")
            )
        )
        candidates = captures.unionByName(
            existing.withColumn("is_stored", F.lit(True)), allowMissingColumns=True
        )
        bucketed = candidates.join(F.broadcast(file_counts), SNAPSHOT_KEYS).withColumn(
            "file", F.pmod(F.xxhash64("url"), "files")
        )
        priority_window = Window.partitionBy(*SNAPSHOT_KEYS, "file", "url").orderBy(
            *map(F.desc, [*_CAPTURE_PRIORITY, "is_stored"])
        )
        ranked = bucketed.repartition(*SNAPSHOT_KEYS, "file").withColumn(
            "place", F.row_number().over(priority_window)
        )
        return ranked.filter(
            (F.col("place") == 1) & F.col("is_stored").isNull()
        ).select(self.pages.schema.names)

    def _drop_displaced(self, snapshots: set[Snapshot], scratch: ScratchTables) -> None:
        stored = self.pages.read(snapshots).drop("html")
        superseded = scratch.store(
            stored.join(
                keep_last(stored, PAGE_KEYS, _CAPTURE_PRIORITY),
                "capture_id",
                "left_anti",
            )
        )
        if affected_snapshots := collect_snapshots(superseded):
            superseded_ids = broadcast_if_fits(superseded.select("capture_id"))
            deduplicated = self.pages.read(affected_snapshots).join(
                superseded_ids, "capture_id", "left_anti"
            )
            self.pages.replace(
                deduplicated.select(self.pages.schema.names), rebalance=False
            )
