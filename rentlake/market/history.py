"""What happened to each offer over time.

Rows are first reduced to one per offer and day, so an offer's window is never longer than the calendar.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.dates import days_spanned
from rentlake.operators.offers import (
    daily_prices,
    filter_priced,
    build_site_calendar,
    get_site_date_ranges,
)
from rentlake.operators.relational import (
    alias_columns,
    make_struct,
    consecutive_run_id,
    hashed_window,
)
from rentlake.operators.sizing import MAX_GROUP_ROWS, collect_bounded, get_limit
from rentlake.schemas import OFFER_KEYS, SNAPSHOT_KEYS
from rentlake.scratch import materialize

# Offers are counted in so many buckets, which shows the hot ones without a shuffle of all offers.
_OFFER_BUCKETS = 4096
# Far fewer than for a plain sort: a task that groups and then sorts holds its rows in two hash tables as well.
_PRICES_PER_TASK = 75_000


def diff_snapshots(listings: DataFrame) -> DataFrame:
    """The change feed of the snapshots: offers 'added', 'removed' and 'repriced' since their site's last day."""
    timeline = hashed_window(OFFER_KEYS).orderBy("run_date")
    day, previous_day, next_day, price = map(
        F.col, ["run_date", "previous_day", "next_day", "price"]
    )
    compared = _join_site_calendar(listings).withColumns(
        {
            "price_before": F.when(
                F.lag(day).over(timeline) == previous_day, F.lag(price).over(timeline)
            ),
            "stays": F.lead(day).over(timeline).eqNullSafe(next_day),
        }
    )
    before = F.col("price_before")
    arrival = make_struct(
        run_date=day,
        previous_date=previous_day,
        change_type=F.when(before.isNull(), "added").otherwise("repriced"),
        old_price=before,
        new_price=price,
    )
    departure = make_struct(
        run_date=next_day,
        previous_date=day,
        change_type=F.lit("removed"),
        old_price=price,
        new_price=F.lit(None),
    )
    arrives = previous_day.isNotNull() & ~before.eqNullSafe(price)
    departs = ~F.col("stays")
    changes = F.array_compact(
        F.array(F.when(arrives, arrival), F.when(departs, departure))
    )
    return compared.filter(arrives | departs).select(*OFFER_KEYS, F.inline(changes))


def fill_snapshot_gaps(listings: DataFrame, max_days_apart: int = 3) -> DataFrame:
    """Each offer on every day on which it was seen, or which lies between two sightings that are close enough.

    A filled day carries the `price` of the day `seen_on`. Its `origin` is 'missing_snapshot' if the website has no
    priced row on that day and 'missing_offer' otherwise; the other days are 'seen'.
    """
    day = F.col("run_date")
    seen_on = F.col("seen_on")
    following = F.col("following")
    prices = filter_priced(listings).select(*OFFER_KEYS, "run_date", "price")
    snapshots, bucket_rows = _scan_snapshots_and_bucket_counts(prices)
    daily = daily_prices(_partition_by_offer(prices, bucket_rows))
    sightings = daily.withColumn(
        "following", F.lead(day).over(hashed_window(OFFER_KEYS).orderBy(day))
    )
    last_day = F.when(
        F.date_diff(following, day) <= max_days_apart, F.date_sub(following, 1)
    ).otherwise(day)
    days = F.explode(F.sequence(day, last_day)).alias("run_date")
    filled = sightings.select(*OFFER_KEYS, days, day.alias("seen_on"), "price")
    crawled = snapshots.withColumn("gap", F.lit("missing_offer"))
    origin = F.when(day == seen_on, "seen").otherwise(
        F.coalesce("gap", F.lit("missing_snapshot"))
    )
    return filled.join(crawled, SNAPSHOT_KEYS, "left").select(
        *filled.columns, origin.alias("origin")
    )


def build_price_history(listings: DataFrame) -> DataFrame:
    """The periods in which an offer stood at one `price`, numbered in `version_no`.

    A period runs from `valid_from` up to but not including `valid_to`, which is null while it lasts. Days on
    which the website was not crawled do not interrupt it.
    """

    def continues(earlier: Column, later: Column) -> Column:
        return (earlier["next_day"] == later["run_date"]) & (
            earlier["price"] == later["price"]
        )

    periods = _sessionize_days(
        _join_site_calendar(listings).drop("previous_day"),
        continues,
        "version_no",
        valid_from=F.min("run_date"),
        valid_to=F.max_by("next_day", "run_date"),
        price=F.min("price"),
    )
    return periods.select(*OFFER_KEYS, "valid_from", "valid_to", "price", "version_no")


def compute_time_on_market(listings: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Each offer's spells on the market with the price at both ends. A longer gap makes it a relisting."""
    spells = _sessionize_days(
        daily_prices(listings),
        lambda earlier, later: F.date_diff(later["run_date"], earlier["run_date"])
        <= max_gap_days,
        "spell_no",
        first_seen=F.min("run_date"),
        last_seen=F.max("run_date"),
        first_price=F.min_by("price", "run_date"),
        last_price=F.max_by("price", "run_date"),
        days_seen=(F.max("day_no") - F.min("day_no") + 1).cast("bigint"),
    )
    return spells.join(get_site_date_ranges(filter_priced(listings)), "website").select(
        *OFFER_KEYS,
        "spell_no",
        "first_seen",
        "last_seen",
        "first_price",
        "last_price",
        days_spanned("first_seen", "last_seen").alias("days_listed"),
        "days_seen",
        (F.date_diff("site_last_day", "last_seen") < max_gap_days).alias("still_open"),
    )


def estimate_offer_survival(listings: DataFrame, gone_after_days: int = 3) -> DataFrame:
    """The Kaplan-Meier curve of how long offers stay listed, per number of bedrooms.

    An offer is `censored` while it may still be on the market. Offers that were there on their website's
    first day are left out, since their start is unknown.
    """
    offers = listings.groupBy(OFFER_KEYS).agg(
        F.min("run_date").alias("first_seen"), F.max("run_date").alias("last_seen")
    )
    observed = offers.join(get_site_date_ranges(listings), "website").filter(
        F.col("first_seen") > F.col("site_first_day")
    )
    has_ended = F.date_diff("site_last_day", "last_seen") >= gone_after_days
    durations = observed.groupBy(
        "bedrooms", days_spanned("first_seen", "last_seen").alias("days_listed")
    ).agg(
        F.count_if(has_ended).alias("ended"), F.count_if(~has_ended).alias("censored")
    )
    curve = Window.partitionBy("bedrooms")
    at_risk = F.sum(F.col("ended") + F.col("censored")).over(
        curve.orderBy(F.desc("days_listed"))
    )
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        curve.orderBy("days_listed")
    )
    return durations.withColumn("at_risk", at_risk).select(
        "bedrooms",
        "days_listed",
        "at_risk",
        "ended",
        "censored",
        survival.alias("survival"),
    )


def _offer_bucket() -> Column:
    return F.pmod(F.xxhash64(*OFFER_KEYS), F.lit(_OFFER_BUCKETS))


def _scan_snapshots_and_bucket_counts(
    prices: DataFrame,
) -> tuple[DataFrame, dict[int, int]]:
    """The websites and days that have rows, and the number of rows in each bucket of offers, from one scan."""
    bucketed = prices.withColumn("bucket", _offer_bucket())
    counts = materialize(
        bucketed.groupingSets(
            [SNAPSHOT_KEYS, ["bucket"]], *SNAPSHOT_KEYS, "bucket"
        ).count()
    )
    of_bucket = F.col("bucket").isNotNull()
    bucket_rows = collect_bounded(
        counts.filter(of_bucket).select("bucket", "count"), _OFFER_BUCKETS
    )
    return counts.filter(~of_bucket).select(SNAPSHOT_KEYS), dict(bucket_rows)


def _partition_by_offer(prices: DataFrame, bucket_rows: dict[int, int]) -> DataFrame:
    """Each offer's rows in one task, so that its daily prices and its window share a shuffle.

    Only a bucket with a hot offer is shuffled once more, to reduce it to daily prices first.
    """
    total = sum(bucket_rows.values())
    limit = total // _OFFER_BUCKETS + get_limit(prices, MAX_GROUP_ROWS)
    if hot := [bucket for bucket, rows in bucket_rows.items() if rows > limit]:
        is_hot = _offer_bucket().isin(hot)
        prices = prices.filter(~is_hot).unionByName(daily_prices(prices.filter(is_hot)))
    tasks = max(
        total // _PRICES_PER_TASK + 1,
        prices.sparkSession.sparkContext.defaultParallelism,
    )
    return prices.repartition(tasks, *OFFER_KEYS)


def _join_site_calendar(listings: DataFrame) -> DataFrame:
    return daily_prices(listings).join(
        materialize(build_site_calendar(filter_priced(listings))), SNAPSHOT_KEYS
    )


def _sessionize_days(
    days: DataFrame,
    continues: Callable[[Column, Column], Column],
    number: str,
    **ends: Column,
) -> DataFrame:
    """One row per run of an offer's days in which each continues the one before, counted from 1 in `number`.

    The days inside a run are dropped early, so the aggregates `ends` see only its first and last. They may use
    `day_no`, which counts all days of the offer.
    """
    timeline = hashed_window(OFFER_KEYS).orderBy("run_date")
    day = F.struct(*(name for name in days.columns if name not in OFFER_KEYS))
    marked = days.repartition(*OFFER_KEYS).withColumns(
        {
            "day_no": F.row_number().over(timeline),
            "follows": continues(F.lag(day).over(timeline), day),
            "is_followed": continues(day, F.lead(day).over(timeline)),
        }
    )
    edges = marked.filter(~(F.col("follows") & F.col("is_followed")).eqNullSafe(True))
    return (
        edges.withColumn(number, consecutive_run_id(F.col("follows"), timeline))
        .groupBy(*OFFER_KEYS, number)
        .agg(*alias_columns(ends))
    )
