"""Streaming jobs that process scraped cards."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rentlake.operators.listings import project_listing, rejected_cards
from rentlake.operators.relational import consecutive_run_id
from rentlake.sources.day_tables import DayTable
from rentlake.sources.tables import empty_table
from rentlake.sources.update_log import UpdateLog
from rentlake.sources.zones import collect_snapshots
from rentlake.spec import DEFAULT_RULES, ParsingRules
from rentlake.streaming.job import StreamJob

_CRAWL_KEYS = ["website", "search_url"]


@dataclass(frozen=True)
class CardRoutingJob(StreamJob):
    """Appends each card exactly once to either the listings table or the quarantine table.

    Card IDs are deduplicated in the state store, so batches read no stored cards and never drop late data.
    Only a retried batch checks which of its cards are already in the tables.
    """

    table = "card_texts"

    rules: ParsingRules = DEFAULT_RULES

    @cached_property
    def listings(self) -> DayTable:
        """The table of valid cards, parsed into typed listings."""
        schema = project_listing(empty_table(self.spark, self.table), self.rules).schema
        return DayTable(self.spark, f"{self.root}/listings", schema)

    @cached_property
    def quarantine(self) -> DayTable:
        """The table of rejected cards, with their raw text and rejection `reason`."""
        schema = rejected_cards(empty_table(self.spark, self.table), self.rules).schema
        return DayTable(self.spark, f"{self.root}/quarantine", schema)

    def result(self) -> DataFrame:
        """Return the union of both tables, filling missing columns with nulls."""
        return self.listings.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )

    def _stages(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "route": stream_df.dropDuplicates(["card_id"]).writeStream.foreachBatch(
                self._route
            )
        }

    def _route(self, cards_df: DataFrame, batch_id: int) -> None:
        is_first_attempt = self._is_first_attempt(batch_id)
        cards_df.persist()
        try:
            for table, transform in (
                (self.listings, project_listing),
                (self.quarantine, rejected_cards),
            ):
                if is_first_attempt:
                    table.append(transform(cards_df, self.rules))
                else:
                    table.append_new(
                        transform(cards_df, self.rules),
                        ["card_id"],
                        {day for _, day in collect_snapshots(cards_df)},
                    )
        finally:
            cards_df.unpersist()


@dataclass(frozen=True)
class CrawlSessionsJob(StreamJob):
    """Sessionizes each search's card events, ending a session after more than `gap_seconds` of inactivity.

    The stream pre-aggregates events into tumbling windows (slots) of `gap_seconds`. A slot never spans two sessions,
    so each session is a sequence of slots. A late card therefore updates only one slot even if it merges two
    sessions, and a high-volume search is distributed across tasks instead of being sorted in one.
    """

    table = "card_texts"

    gap_seconds: int = 300

    @property
    def slots(self) -> UpdateLog:
        """The changelog of slots updated by each batch."""
        return UpdateLog(self.spark, f"{self.root}/slots", [*_CRAWL_KEYS, "window"])

    def result(self) -> DataFrame:
        """Return each session so far with its start and end times, card count, and lowest and highest page number."""
        window_spec = Window.partitionBy(_CRAWL_KEYS).orderBy("started_at")
        gap_micros = F.unix_micros("started_at") - F.unix_micros(
            F.lag("ended_at").over(window_spec)
        )
        sessionized_df = self.slots.current().withColumn(
            "session",
            consecutive_run_id(gap_micros <= self.gap_seconds * 10**6, window_spec),
        )
        sessions_df = sessionized_df.groupBy(*_CRAWL_KEYS, "session").agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("cards").alias("cards"),
            F.min("first_page").alias("first_page"),
            F.max("last_page").alias("last_page"),
        )
        return sessions_df.drop("session")

    def _stages(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        events_df = stream_df.select("card_id", *_CRAWL_KEYS, "page_no", "read_at")
        slots_df = (
            events_df.dropDuplicates(["card_id", "read_at"])
            .groupBy(*_CRAWL_KEYS, F.window("read_at", f"{self.gap_seconds} seconds"))
            .agg(
                F.min("read_at").alias("started_at"),
                F.max("read_at").alias("ended_at"),
                F.count("*").alias("cards"),
                F.min("page_no").alias("first_page"),
                F.max("page_no").alias("last_page"),
            )
        )
        return {
            "slots": slots_df.writeStream.outputMode("update").foreachBatch(
                self.slots.write
            )
        }
