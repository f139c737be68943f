"""Streaming jobs that process raw listings.

In a stream, `current_timestamp()` returns the micro-batch timestamp, which is stable across retries. The stateful
jobs tag their state with it to identify what a batch changed without reading any table.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rentlake.operators.offers import filter_priced
from rentlake.operators.relational import make_struct
from rentlake.schemas import OFFER_KEYS, TABLE_SCHEMAS
from rentlake.scratch import ScratchTables
from rentlake.sources.parquet import parquet_writer
from rentlake.sources.update_log import UpdateLog
from rentlake.sources.zones import Zone
from rentlake.streaming.job import StreamJob


@dataclass(frozen=True)
class PromotionJob(StreamJob):
    """Appends each row exactly once to the processed snapshot for its website and run date, however late it arrives.

    Row IDs are deduplicated in the state store, so only a retried batch reads the zone. Each batch adds a file to
    its snapshots; `compact_zone` merges these files.
    """

    table = "raw_listings"

    @property
    def processed(self) -> Zone:
        """The job's output zone."""
        return Zone(
            self.spark,
            f"{self.root}/processed",
            StructType.fromDDL(TABLE_SCHEMAS[self.table]),
        )

    def result(self) -> DataFrame:
        """Return the rows in the processed zone."""
        return self.processed.read()

    def _stages(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "promote": stream_df.dropDuplicates(["row_id"]).writeStream.foreachBatch(
                self._promote
            )
        }

    def _promote(self, listings_df: DataFrame, batch_id: int) -> None:
        if self._is_first_attempt(batch_id):
            self.processed.append(listings_df)
        else:
            with ScratchTables(listings_df.sparkSession) as scratch:
                self.processed.append_new(scratch.store(listings_df), ["row_id"])


@dataclass(frozen=True)
class NewOffersJob(StreamJob):
    """Emits each offer when it first appears, and again only if a late row shows that it appeared earlier."""

    table = "raw_listings"

    @property
    def announcements(self) -> UpdateLog:
        """The changelog of new and corrected offers from each batch."""
        return UpdateLog(self.spark, f"{self.root}/announcements", OFFER_KEYS)

    def result(self) -> DataFrame:
        """Return each offer with the run date, ID and price of its earliest row."""
        return self.announcements.current()

    def _stages(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        observation = F.struct("run_date", "row_id", "price", "batch_time")
        offers_df = (
            _with_batch_time(filter_priced(stream_df))
            .groupBy(OFFER_KEYS)
            .agg(F.min(observation).alias("first"))
        )
        updates_df = offers_df.filter(
            F.col("first.batch_time") == F.current_timestamp()
        ).select(
            "first.row_id",
            *OFFER_KEYS,
            F.col("first.run_date").alias("first_seen"),
            "first.price",
        )
        return {
            "offers": updates_df.writeStream.outputMode("update").foreachBatch(
                self.announcements.write
            )
        }


@dataclass(frozen=True)
class PriceCutsJob(StreamJob):
    """Raises an alert when an offer's daily price drops to at most the fraction `cut_to` of its previous price.

    The first query tracks the minimum price per offer and day, and emits it only when it is new or has decreased, so
    duplicate rows never grow the state. The second tracks each offer's price history, re-evaluates the changed days
    and the two adjacent ones, and publishes the alerts raised, updated or withdrawn in that range.
    """

    table = "raw_listings"

    cut_to: tuple[int, int] = (19, 20)

    @property
    def alerts(self) -> UpdateLog:
        """The alert changelog. An alert that no longer applies is re-emitted with `withdrawn` set."""
        return UpdateLog(self.spark, f"{self.root}/alerts", [*OFFER_KEYS, "run_date"])

    def result(self) -> DataFrame:
        """Return the active alerts."""
        return self.alerts.current().filter(~F.col("withdrawn")).drop("withdrawn")

    def _stages(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        prices_df = self._watch(
            f"{self.root}/prices/*.parquet",
            stream_df.select(*OFFER_KEYS, "run_date", "price").schema,
        )
        changes_df = self._alert_changes(prices_df)
        return {
            "prices": _new_daily_prices(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._pass_on),
            "alerts": changes_df.writeStream.outputMode("update").foreachBatch(
                self.alerts.write
            ),
        }

    def _pass_on(self, prices_df: DataFrame, _batch_id: int) -> None:
        parquet_writer(prices_df, "append").save(f"{self.root}/prices")

    def _alert_changes(self, prices_df: DataFrame) -> DataFrame:
        entry = F.struct("run_date", "price", "batch_time")
        offers_df = _slice_changed_prices(
            _with_batch_time(prices_df)
            .groupBy(OFFER_KEYS)
            .agg(F.collect_list(entry).alias("prices"))
        )
        prior_prices = F.filter(
            "prices", lambda price: price["batch_time"] != F.current_timestamp()
        )
        daily_df = offers_df.withColumn("earlier", prior_prices).select(
            *OFFER_KEYS,
            _min_price_per_day("earlier").alias("before"),
            _min_price_per_day("prices").alias("now"),
        )
        cuts_df = daily_df.withColumns(
            {name: self._cuts(name) for name in ("before", "now")}
        )
        withdrawn_cuts = F.filter(
            "before", lambda cut: ~F.array_contains("now.run_date", cut["run_date"])
        )
        changes = F.concat(
            F.transform(
                F.array_except("now", "before"),
                lambda cut: cut.withField("withdrawn", F.lit(False)),
            ),
            F.transform(
                withdrawn_cuts, lambda cut: cut.withField("withdrawn", F.lit(True))
            ),
        )
        return cuts_df.select(*OFFER_KEYS, F.inline(changes))

    def _cuts(self, daily_prices_col: str) -> Column:
        numerator, denominator = self.cut_to

        def detect_price_cut(current: Column, index: Column) -> Column:
            previous = F.get(daily_prices_col, index - 1)
            alert = make_struct(
                run_date=current["run_date"],
                previous_date=previous["run_date"],
                old_price=previous["price"],
                new_price=current["price"],
            )
            return F.when(
                denominator * current["price"] <= numerator * previous["price"], alert
            )

        return F.array_compact(F.transform(daily_prices_col, detect_price_cut))


def _with_batch_time(stream_df: DataFrame) -> DataFrame:
    return stream_df.withColumn("batch_time", F.current_timestamp())


def _new_daily_prices(stream_df: DataFrame) -> DataFrame:
    min_price = F.min(F.struct("price", "batch_time")).alias("lowest")
    daily_df = (
        _with_batch_time(filter_priced(stream_df))
        .groupBy(*OFFER_KEYS, "run_date")
        .agg(min_price)
    )
    return daily_df.filter(F.col("lowest.batch_time") == F.current_timestamp()).select(
        *OFFER_KEYS, "run_date", "lowest.price"
    )


def _slice_changed_prices(offers_df: DataFrame) -> DataFrame:
    """Return each offer's sorted `prices` for the date range this batch changed, plus one priced day on each side."""
    changed_days = F.filter(
        "prices", lambda price: price["batch_time"] == F.current_timestamp()
    )["run_date"]
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    previous_day = F.array_max(F.filter("prices.run_date", lambda day: day < first_day))
    next_day = F.array_min(F.filter("prices.run_date", lambda day: day > last_day))
    prices_in_range = F.filter(
        "prices", lambda price: price["run_date"].between(first_day, last_day)
    )
    # Using `inline` for each pair of bounds stops the optimizer from recomputing them for every array element.
    return (
        offers_df.select(
            "*",
            F.inline(
                F.array(
                    make_struct(
                        first_day=F.array_min(changed_days),
                        last_day=F.array_max(changed_days),
                    )
                )
            ),
        )
        .select(
            *offers_df.columns,
            F.inline(
                F.array(
                    make_struct(
                        first_day=F.coalesce(previous_day, first_day),
                        last_day=F.coalesce(next_day, last_day),
                    )
                )
            ),
        )
        .select(*OFFER_KEYS, F.sort_array(prices_in_range).alias("prices"))
    )


def _min_price_per_day(prices_col: str) -> Column:
    """Return the first (lowest-priced) entry for each day from an array sorted by day and price."""
    return F.filter(
        prices_col,
        lambda price, index: ~price["run_date"].eqNullSafe(
            F.get(prices_col, index - 1)["run_date"]
        ),
    )
