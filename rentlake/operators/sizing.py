"""Choose execution strategies by table or group size. Thresholds come from the Spark session config."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rentlake.operators.relational import join_null_safe
from rentlake.scratch import materialize

MAX_BROADCAST_BYTES = "spark.rentlake.maxBroadcastBytes"
MAX_GROUP_ROWS = "spark.rentlake.maxGroupRows"
_DEFAULT_LIMITS = {MAX_BROADCAST_BYTES: 32 * 1024 * 1024, MAX_GROUP_ROWS: 300_000}

Transform = Callable[[DataFrame], DataFrame]


def collect_bounded(df: DataFrame, limit: int) -> list[Row]:
    """Collect a small table, such as configuration. Raise `ValueError` if it has more than `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} rows of ({', '.join(df.columns)}).")
    return rows


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of `df` is within the broadcast threshold."""
    size_bytes = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= get_limit(df, MAX_BROADCAST_BYTES)


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is within the broadcast threshold. Otherwise, joining it requires a shuffle."""
    return F.broadcast(df) if fits_broadcast(df) else df


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few input splits across all cores. Larger scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return df.groupBy(*keys).count().select(F.max("count")).first()[0] or 0


def transform_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    *,
    small: Transform,
    hot: Transform,
    at_most: int | None = None,
    small_rows: int | None = None,
) -> DataFrame:
    """Apply `small` to groups that fit in one task and `hot` to skewed groups, then union the results.

    Both transforms must be equivalent. `hot` has to split its groups across tasks, which takes extra shuffles
    that most of the data can skip. `small_rows` lowers the threshold when `small` is resource-intensive.

    `df` is evaluated more than once. If it is expensive to compute, pass a cheap upper bound on group size as
    `at_most`: `df` is then materialized and measured only if that bound exceeds the threshold.
    """
    limit = get_limit(df, MAX_GROUP_ROWS)
    if small_rows is not None:
        limit = min(limit, small_rows)
    if at_most is not None:
        if at_most <= limit:
            return small(df)
        df = materialize(df)
    hot_keys = materialize(
        df.groupBy(*keys).count().filter(F.col("count") > limit).select(*keys)
    )
    if hot_keys.isEmpty():
        return small(df)
    return small(join_null_safe(df, hot_keys, keys, "left_anti")).unionByName(
        hot(join_null_safe(df, hot_keys, keys, "left_semi"))
    )


def get_limit(df: DataFrame, config_key: str) -> int:
    """Read a size limit from the DataFrame's session config, falling back to its default."""
    return int(df.sparkSession.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))
