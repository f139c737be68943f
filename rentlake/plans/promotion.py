"""Promote snapshots from the raw zone to the processed zone."""

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rentlake.operators.cleaning import drop_empty_listings, trim_listing_texts
from rentlake.session import limit_task_size
from rentlake.sources.zones import Snapshot, Zone, merge_schemas, write_zone

Transform = Callable[[DataFrame], DataFrame]

CLEANING_TRANSFORMS: tuple[Transform, ...] = (trim_listing_texts, drop_empty_listings)


def promote_snapshots(
    spark: SparkSession,
    raw_root: str,
    processed_root: str,
    snapshots: Iterable[Snapshot],
    transforms: Sequence[Transform] = (),
) -> DataFrame:
    """Promote the given `(website, run_date)` pairs and return them as read back from the processed zone.

    Without `transforms` the copy is exact: every snapshot keeps the schema of its own files. If any snapshot is
    missing from the raw zone, nothing is written and `MissingSnapshotError` is raised.
    """
    return merge_schemas(
        promote(Zone(spark, raw_root), set(snapshots), processed_root, transforms)
    )


def promote(
    raw_zone: Zone,
    snapshots: Collection[Snapshot],
    processed_root: str,
    transforms: Sequence[Transform] = (),
) -> list[DataFrame]:
    """Copy snapshots file by file, without a shuffle, and return the copies as one DataFrame per schema."""
    promoted_dfs = []
    for snapshot_group, raw_df in raw_zone.by_schema(snapshots):
        transformed_df = _apply_transforms(raw_df, transforms)
        processed_zone = Zone(raw_zone.spark, processed_root, transformed_df.schema)
        if snapshot_group:
            # Limit task size because each task sorts all its rows by snapshot before writing.
            with limit_task_size(raw_zone.spark):
                processed_zone.replace(transformed_df, snapshot_group, rebalance=False)
        promoted_dfs.append(processed_zone.read(snapshot_group))
    return promoted_dfs


def write_processed(
    raw_df: DataFrame,
    snapshots: Iterable[Snapshot],
    processed_root: str,
    transforms: Sequence[Transform] = (),
) -> Zone:
    """Write raw rows to the processed zone. Like `promote`, but the source is a plain table instead of a zone."""
    return write_zone(_apply_transforms(raw_df, transforms), processed_root, snapshots)


def _apply_transforms(df: DataFrame, transforms: Sequence[Transform]) -> DataFrame:
    return reduce(lambda acc, transform: acc.transform(transform), transforms, df)
