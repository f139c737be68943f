"""Shared helpers for writing Parquet and reading selected table partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from rentlake.session import held_settings

# On local or mounted disks Hadoop would write a .crc sidecar for every file, although Parquet has its own
# checksums. Other file systems ignore these options.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Rebalancing requires adaptive query execution. Per-file overhead dominates when writing many small partitions,
# so they must not be coalesced into a single task.
_REBALANCE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}

# Only the DataSource V2 Parquet reader can push a count down to the file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def parquet_writer(rows: DataFrame, mode: str) -> DataFrameWriter:
    """Return a Parquet writer for `rows` with the given save mode."""
    return rows.write.format("parquet").mode(mode).options(**_NO_CHECKSUM_OPTIONS)


def write_partitions(
    rows: DataFrame,
    root: str,
    columns: Sequence[str],
    mode: str,
    *,
    rebalance: bool = True,
) -> None:
    """Append to or overwrite only the partitions present in `rows`.

    Rebalancing writes one file per small partition and splits large partitions across tasks. The shuffle
    can be skipped if the rows were read from a table with the same partitioning.
    """
    output_df = rows.hint("rebalance", *columns) if rebalance else rows
    with held_settings(rows.sparkSession, _REBALANCE_SETTINGS):
        parquet_writer(output_df, mode).partitionBy(*columns).option(
            "partitionOverwriteMode", "dynamic"
        ).save(root)


def read_partitions(
    spark: SparkSession, root: str, partition_dirs: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given partition directories of the table at `root` without listing any others."""
    return (
        _load_partitions(spark, "parquet", root, partition_dirs, schema).select(
            schema.names
        )
        if partition_dirs
        else empty_dataframe(spark, schema)
    )


def list_partition_files(
    spark: SparkSession,
    root: str,
    partition_dirs: Sequence[str],
    key_schema: StructType,
) -> DataFrame:
    """List the partition keys, `file_path` and `file_size` of each data file in `partition_dirs` without opening it."""
    if not partition_dirs:
        return empty_dataframe(
            spark, f"{key_schema.toDDL()}, file_path string, file_size bigint"
        )
    files = _load_partitions(
        spark,
        "binaryFile",
        root,
        partition_dirs,
        StructType.fromDDL(f"{key_schema.toDDL()}, {_FILE_SCHEMA}"),
    )
    return files.select(*key_schema.names, "_metadata.file_path", "_metadata.file_size")


def count_parquet_rows(spark: SparkSession, path: str, schema: StructType) -> int:
    """Count a Parquet table's rows from its footers, using a cloned session to isolate the pushdown settings."""
    cloned_session = SparkSession(
        spark.sparkContext,
        spark._jsparkSession.cloneSession(),
        _AGGREGATE_PUSHDOWN_SETTINGS,
    )
    return cloned_session.read.schema(schema).parquet(path).count()


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` tells the optimizer it is empty, so it can prune joins and stages."""
    return spark.createDataFrame([], schema).limit(0)


def _load_partitions(
    spark: SparkSession,
    file_format: str,
    root: str,
    partition_dirs: Sequence[str],
    schema: StructType,
) -> DataFrame:
    # Cap partition discovery parallelism; Spark would otherwise start one listing task per directory.
    discovery_parallelism = str(spark.sparkContext.defaultParallelism)
    with held_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": discovery_parallelism
        },
    ):
        return (
            spark.read.schema(schema)
            .option("basePath", root)
            .load(list(partition_dirs), file_format)
        )
