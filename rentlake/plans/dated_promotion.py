"""Copy the collectors' dated files from a raw root to the same relative paths under a processed root."""

import shutil
from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions.paths import parse_snapshot_path, safe_join_path
from rentlake.operators.sizing import collect_bounded, repartition_small_scan
from rentlake.schemas import LISTING_SCHEMA
from rentlake.scratch import materialize
from rentlake.sources.dated import dated_path
from rentlake.sources.exports import export_parquet
from rentlake.sources.folders import qualify_path
from rentlake.sources.parquet import empty_dataframe
from rentlake.sources.parquet_archive import LISTING_ARROW_SCHEMA, try_open_parquet
from rentlake.sources.partitioned import MAX_PARTITIONS_PER_JOB
from rentlake.sources.task_files import file_type, open_file, replacing_file
from rentlake.sources.zones import MissingSnapshotError, Snapshot


def promote_dated(
    spark: SparkSession,
    raw_root: str,
    processed_root: str,
    snapshots: Iterable[Snapshot],
) -> DataFrame:
    """Run `promote_dated_files` on the files of the given snapshots."""
    paths = pa.array([dated_path("", snapshot) for snapshot in snapshots], pa.string())
    return promote_dated_files(
        spark.createDataFrame(pa.table({"file_path": paths})), raw_root, processed_root
    )


def promote_dated_files(
    files: DataFrame, raw_root: str, processed_root: str
) -> DataFrame:
    """Copy each `file_path` from `raw_root` to `processed_root`, and return it with its `outcome`.

    A 'promoted' file is copied byte for byte, preserving its schema and values, and atomically replaces any
    previous copy. The same applies to an 'empty' file, except that one without columns gets the listing schema
    so that Spark can read it. 'misnamed' and 'unreadable' files are skipped without affecting the others. If a
    validly named path does not exist, nothing is written and `MissingSnapshotError` is raised.
    """
    spark = files.sparkSession
    roots = {
        "source": qualify_path(spark, raw_root),
        "target": qualify_path(spark, processed_root),
    }
    is_dated = parse_snapshot_path("file_path").isNotNull()
    path_cols = [
        F.when(is_dated, safe_join_path(root, "file_path")).alias(name)
        for name, root in roots.items()
    ]
    paths_df = repartition_small_scan(
        materialize(files.select("file_path").distinct())
    ).select("*", *path_cols)
    file_types_df = materialize(
        paths_df.withColumns(
            {f"{name}_type": _apply_per_file(_file_type_name, name) for name in roots}
        )
    )
    if missing := file_types_df.filter(
        F.col("source_type") == FileType.NotFound.name
    ).first():
        raise MissingSnapshotError(f"There is no {missing.source}.")

    outcomes_df = materialize(
        file_types_df.withColumn(
            "outcome", _apply_per_file(_promote_file, "source", "target")
        )
    )
    _promote_folders(outcomes_df)
    return outcomes_df.select("file_path", "outcome")


def _promote_folders(outcomes_df: DataFrame) -> None:
    """Promote paths whose source or target is a Spark output folder, which must be read or replaced with Spark."""
    has_folder = F.lit(FileType.Directory.name).isin(
        F.col("source_type"), F.col("target_type")
    )
    spark = outcomes_df.sparkSession
    reader = outcomes_df.sparkSession.read.option("mergeSchema", True)
    for file in collect_bounded(
        outcomes_df.filter(has_folder & (F.col("outcome") != "unreadable")),
        MAX_PARTITIONS_PER_JOB,
    ):
        df = (
            empty_dataframe(spark, LISTING_SCHEMA)
            if file.outcome == "empty"
            else reader.parquet(file.source)
        )
        export_parquet(df, file.target)


def _promote_file(source: str | None, target: str | None) -> str:
    if source is None:
        return "misnamed"
    if file_type(source) == FileType.Directory:
        return "promoted"
    with open_file(source) as source_file:
        if (parquet := try_open_parquet(source_file)) is None:
            return "unreadable"
        if file_type(target) != FileType.Directory:
            with replacing_file(target) as target_file:
                if parquet.metadata.num_columns:
                    source_file.seek(0)
                    shutil.copyfileobj(source_file, target_file)
                else:
                    pq.write_table(LISTING_ARROW_SCHEMA.empty_table(), target_file)
        return (
            "promoted"
            if parquet.metadata.num_columns and parquet.metadata.num_rows
            else "empty"
        )


def _file_type_name(location: str | None) -> str | None:
    return location and file_type(location).name


def _apply_per_file(file_fn: Callable[..., str | None], *path_cols: str) -> Column:
    """Apply `file_fn` to each row's paths. It has side effects, so the optimizer must not duplicate or reorder it."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(file_fn, *(column.to_pylist() for column in columns)), pa.string()
        )

    return F.arrow_udf(process_batch, "string").asNondeterministic()(*path_cols)
