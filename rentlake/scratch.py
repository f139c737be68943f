"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from rentlake.session import held_settings
from rentlake.sources.folders import ManagedFolder
from rentlake.sources.parquet import parquet_writer

# Materializing a table truncates its lineage, so upstream shuffle files can be deleted immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory that all executors can access and that is deleted on application exit."""
    return _create_managed_folder(spark, purpose).path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into a scratch table and return that table.

    This truncates the lineage and tolerates executor loss. Downstream steps benefit from column pruning,
    and Spark plans broadcast joins using the table's actual size.
    """
    return ScratchTables(rows.sparkSession).store(rows)


class ScratchTables:
    """Intermediate tables for a multi-step job, which can delete each one as soon as it is no longer needed.

    When used as a context manager, all tables are deleted on exit.
    """

    def __init__(self, spark: SparkSession):
        self._folder = _create_managed_folder(spark, "steps")
        self._numbers = count()
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to a new scratch table and read it back."""
        name = f"step-{next(self._numbers)}"
        path = f"{self._folder.path}/{name}"
        with held_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            parquet_writer(rows, "errorifexists").option("compression", "zstd").save(
                path
            )
        table = rows.sparkSession.read.schema(rows.schema).parquet(path)
        self._names[table] = name
        return table

    def free(self, *tables: DataFrame) -> None:
        """Delete tables returned by `store`. They cannot be read afterwards."""
        for table in tables:
            self._folder.remove(self._names.pop(table))


def _create_managed_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    folder = ManagedFolder(spark, _get_scratch_root(spark), f"rentlake-{purpose}")
    folder.remove_at_exit()
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rentlake-"))
    return sc.getCheckpointDir()
