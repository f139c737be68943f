"""Spark session configuration for rentlake jobs."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}

ROWS_PER_TASK = 500_000

# Spark sizes input splits and shuffle partitions by compressed size, but listings are over 10x larger in memory.
# The file open cost is scaled down with the split size so that small files do not need more tasks.
_PARTITION_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_settings_lock = Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_restore_stacks: dict[tuple[SparkSession, str], ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("rentlake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def held_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply `session_settings` with reference counting, for concurrent threads that request the same values.

    The first context to enter applies a setting, and the last to exit restores its previous value.
    """
    with _settings_lock:
        for key, value in settings.items():
            if (spark, key) not in _setting_ref_counts:
                _setting_restore_stacks[spark, key] = ExitStack()
                _setting_restore_stacks[spark, key].enter_context(
                    session_settings(spark, {key: value})
                )
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    _setting_restore_stacks.pop((spark, key)).close()


def limit_task_size(
    spark: SparkSession, row_count: int = 0
) -> AbstractContextManager[None]:
    """Cap partition sizes for full-input sorts and aggregations, so more input means more tasks, not larger ones.

    `row_count` is the number of rows shuffled. Only actions run inside the context are affected.
    """
    settings = cap_size_settings(spark, _PARTITION_SIZE_LIMITS)
    if estimate_task_count(row_count) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        settings["spark.sql.shuffle.partitions"] = str(estimate_task_count(row_count))
    return held_settings(spark, settings)


def estimate_task_count(row_count: int) -> int:
    """Estimate the number of tasks needed to sort or group `row_count` rows."""
    return row_count // ROWS_PER_TASK + 1


def cap_size_settings(spark: SparkSession, limits: Mapping[str, str]) -> dict[str, str]:
    """Return the smaller of the limit and the session's value for each byte-size setting (e.g. '8m')."""
    return {
        key: min(limit, spark.conf.get(key, limit), key=_parse_byte_size)
        for key, limit in limits.items()
    }


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
