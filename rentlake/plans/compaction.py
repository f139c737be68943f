"""Compact the small files that streaming and late-arriving data leave in a zone's snapshots."""

import json
from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlake.schemas import SNAPSHOT_KEYS
from rentlake.session import limit_task_size, estimate_task_count
from rentlake.sources.folders import ManagedFolder, publish_small_file, read_small_file
from rentlake.sources.parquet import count_parquet_rows
from rentlake.sources.partitioned import PartitionedTable
from rentlake.sources.zones import COMPACTIONS, END_MARK, PLAN, Snapshot, Zone

DEFAULT_FILE_BYTES = 128 * 1024**2
_SNAPSHOTS_PER_BATCH = 10_000


def get_file_stats(zone: Zone, snapshots: set[Snapshot] | None = None) -> DataFrame:
    """Return the count (`files`) and size (`bytes`) of each snapshot's top-level data files. Defaults to all snapshots."""
    all_files = zone.files(zone.snapshots() if snapshots is None else snapshots)
    top_level_files = all_files.filter(
        F.col("file_path").rlike("/run_date=[^/]+/[^/]+$")
    )
    return top_level_files.groupBy(SNAPSHOT_KEYS).agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact_zone(zone: Zone, file_bytes: int = DEFAULT_FILE_BYTES) -> set[Snapshot]:
    """Rewrite in place each snapshot that would fit into fewer files of `file_bytes`, and return those snapshots.

    Each snapshot keeps its rows and the schema of its own files. Rows are first copied to a staging folder in the
    zone, because an interrupted overwrite could otherwise lose data. Rerunning resumes an interrupted compaction
    from the staged copy, and the zone rejects other writes until then. Streaming snapshots stored in one folder
    per bucket are skipped.
    """
    zone.require()
    source_zone = Zone(zone.spark, zone.root)
    compacted = set()
    for staging_path in zone.unfinished_compactions():
        compacted |= _replace_from_staging(zone, staging_path)
    # Merging shrinks the total size, which may allow even fewer files. Repeat until stable so a rerun is a no-op.
    candidates = zone.snapshots()
    while target_counts := _get_target_file_counts(zone, candidates, file_bytes):
        sorted_snapshots = sorted(target_counts)
        for offset in range(0, len(sorted_snapshots), _SNAPSHOTS_PER_BATCH):
            for schema_group, df in source_zone.by_schema(
                sorted_snapshots[offset : offset + _SNAPSHOTS_PER_BATCH]
            ):
                _rewrite_snapshots(
                    zone,
                    df,
                    {snapshot: target_counts[snapshot] for snapshot in schema_group},
                )
        compacted |= target_counts.keys()
        candidates = {
            snapshot for snapshot, file_count in target_counts.items() if file_count > 1
        }
    return compacted


def _get_target_file_counts(
    zone: Zone, snapshots: set[Snapshot], file_bytes: int
) -> dict[Snapshot, int]:
    file_stats = get_file_stats(zone, snapshots).withColumn(
        "wanted", F.ceil(F.col("bytes") / file_bytes)
    )
    return {
        Snapshot(row.website, row.run_date): row.wanted
        for row in file_stats.filter("wanted < files").collect()
    }


def _rewrite_snapshots(
    zone: Zone, df: DataFrame, target_counts: dict[Snapshot, int]
) -> None:
    staging_folder = ManagedFolder(zone.spark, f"{zone.root}/{COMPACTIONS}", "copy")
    # The staging table is always read in full. Unpartitioned, it needs no shuffle or sort and only one file per task.
    staging_table = PartitionedTable(
        zone.spark, f"{staging_folder.path}/rows", df.schema, keys=()
    )
    with limit_task_size(zone.spark):
        staging_table.append(df, rebalance=False)
    plan = {
        "schema": df.schema.jsonValue(),
        "files": [
            [website, str(run_date), count]
            for (website, run_date), count in target_counts.items()
        ],
        "rows": count_parquet_rows(
            zone.spark, staging_table.root, staging_table.schema
        ),
    }
    publish_small_file(
        zone.spark, f"{staging_folder.path}/{PLAN}", json.dumps(plan).encode()
    )
    _replace_from_staging(zone, staging_folder.path)
    # Delete the plan first so that it never outlives its completion marker or staged rows.
    staging_folder.remove(PLAN)
    staging_folder.remove()


def _replace_from_staging(zone: Zone, staging_path: str) -> set[Snapshot]:
    plan = json.loads(read_small_file(zone.spark, f"{staging_path}/{PLAN}"))
    schema = StructType.fromJson(plan["schema"])
    target_counts = {
        Snapshot(website, date.fromisoformat(run_date)): count
        for website, run_date, count in plan["files"]
    }
    columns = [
        *zip(*target_counts),
        list(target_counts.values()),
        list(accumulate(target_counts.values())),
    ]
    file_layout = zone.spark.createDataFrame(
        pa.table(columns, names=[*SNAPSHOT_KEYS, "_files", "_files_so_far"])
    )

    # Interrupted compactions from an earlier release have no row count in the plan and are staged by snapshot.
    partition_keys, partitions = (
        ((), [()]) if "rows" in plan else (SNAPSHOT_KEYS, target_counts)
    )
    staging_table = PartitionedTable(
        zone.spark, f"{staging_path}/rows", schema, partition_keys
    )
    staged_df = staging_table.read(staging_table.stored(partitions)).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    row_count = plan["rows"] if "rows" in plan else staged_df.count()
    # Assign each snapshot's files to consecutive partition IDs, since a task writes one file per snapshot.
    partition_id = (F.col("_files_so_far") - F.col("_row") % F.col("_files")).cast(
        "int"
    )
    num_partitions = max(
        *target_counts.values(),
        zone.spark.sparkContext.defaultParallelism,
        estimate_task_count(row_count),
    )
    repartitioned_df = (
        staged_df.join(F.broadcast(file_layout), SNAPSHOT_KEYS)
        .repartitionById(num_partitions, partition_id)
        .select(schema.names)
    )
    with limit_task_size(zone.spark):
        PartitionedTable(zone.spark, zone.root, schema, SNAPSHOT_KEYS).replace(
            repartitioned_df, target_counts, rebalance=False
        )
    publish_small_file(zone.spark, f"{staging_path}/{END_MARK}", b"")
    return set(target_counts)
