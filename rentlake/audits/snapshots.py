"""Completeness checks, volume anomaly detection and column profiling for daily snapshots.

Window functions run over one row per snapshot, so they scale with the number of days rather than listings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.numbers import array_median, is_finite
from rentlake.functions.paths import snapshot_path
from rentlake.functions.text import is_blank
from rentlake.operators.relational import make_struct
from rentlake.schemas import LISTING_TYPES, SNAPSHOT_KEYS


def count_snapshot_rows(listings: DataFrame) -> DataFrame:
    """Return the `row_count` of each non-empty snapshot."""
    return listings.groupBy(SNAPSHOT_KEYS).agg(F.count("*").alias("row_count"))


def build_snapshot_catalog(
    listings: DataFrame, raw_root: str = "raw", processed_root: str = "processed"
) -> DataFrame:
    """Return dated paths, row count and last available snapshot date for every website and day in the history."""
    date_spine = listings.select(
        F.sequence(F.min("run_date"), F.max("run_date"))
    ).scalar()
    counts = count_snapshot_rows(listings)
    websites = counts.select("website").distinct().withColumn("calendar", date_spine)
    days = websites.select("website", F.explode("calendar").alias("run_date")).join(
        counts, SNAPSHOT_KEYS, "left"
    )
    is_missing = F.col("row_count").isNull()
    cumulative_window = Window.partitionBy("website").orderBy("run_date")
    return days.select(
        *SNAPSHOT_KEYS,
        snapshot_path(raw_root, *SNAPSHOT_KEYS).alias("raw_path"),
        snapshot_path(processed_root, *SNAPSHOT_KEYS).alias("processed_path"),
        F.zeroifnull("row_count").alias("row_count"),
        is_missing.alias("missing"),
        F.max(F.when(~is_missing, F.col("run_date")))
        .over(cumulative_window)
        .alias("last_available"),
    )


def profile_snapshots(listings: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts and the min/max of finite values, per snapshot and listing column."""
    field_by_type = {"string": "text", "bigint": "whole", "double": "real"}
    structs = [
        make_struct(
            column_name=F.lit(name),
            **{
                field: F.col(name) if dtype == type_name else F.lit(None).cast(dtype)
                for dtype, field in field_by_type.items()
            },
        )
        for name, type_name in LISTING_TYPES.items()
    ]
    keys = [*SNAPSHOT_KEYS, "column_name"]
    counts = (
        listings.select(*SNAPSHOT_KEYS, F.inline(F.array(*structs)))
        .groupBy(*keys, *field_by_type.values())
        .count()
    )
    row_count = F.col("count")
    number = F.coalesce("real", F.col("whole").cast("double"))
    is_null = number.isNull() & F.col("text").isNull()
    return counts.groupBy(keys).agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(is_null, row_count).otherwise(0)).alias("null_count"),
        F.sum(F.when(is_blank("text"), row_count).otherwise(0)).alias("blank_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.min(F.when(is_finite(number), number)).alias("min_value"),
        F.max(F.when(is_finite(number), number)).alias("max_value"),
    )


def volume_anomalies(
    listings: DataFrame, lookback: int = 7, low: float = 0.5, high: float = 1.5
) -> DataFrame:
    """Compare each snapshot's row count with the median of its website's previous `lookback` snapshots."""
    lookback_window = (
        Window.partitionBy("website").orderBy("run_date").rowsBetween(-lookback, -1)
    )
    counts = count_snapshot_rows(listings).withColumn(
        "recent", F.collect_list("row_count").over(lookback_window)
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    status = (
        F.when(baseline.isNull(), "first")
        .when(row_count < low * baseline, "low")
        .when(row_count > high * baseline, "high")
        .otherwise("normal")
    )
    return (
        counts.withColumn("usual_rows", array_median("recent"))
        .withColumn("verdict", status)
        .drop("recent")
    )
