"""A Parquet table whose partitions are read and overwritten by key, without listing other partitions."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentlake.operators.sizing import collect_bounded
from rentlake.sources.folders import (
    map_concurrently,
    list_entry_names,
    rename,
    write_small_file,
)
from rentlake.sources.parquet import read_partitions, write_partitions

MAX_PARTITIONS_PER_JOB = 1_000_000

# Match Spark's partition directory naming: the characters it escapes and its placeholder for empty values.
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def collect_partitions(rows: DataFrame, keys: Sequence[str]) -> set[tuple]:
    """Collect the distinct values of the partition columns to the driver."""
    return set(
        map(
            tuple,
            collect_bounded(rows.select(*keys).distinct(), MAX_PARTITIONS_PER_JOB),
        )
    )


def unescape_partition_value(name: str) -> str:
    """Decode the value part of a `<key>=<value>` partition directory name."""
    return "" if name == _HIVE_DEFAULT_PARTITION else unquote(name)


@dataclass(frozen=True)
class PartitionedTable:
    """A table with Hive-style `<key>=<value>/...` partitions under `root`, each identified by a tuple of values."""

    spark: SparkSession
    root: str
    schema: StructType
    keys: Sequence[str]

    def folder(self, partition: tuple) -> str:
        """Return a partition's directory path."""
        escaped_values = (
            _ESCAPED_CHARS_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", str(value)
            )
            or _HIVE_DEFAULT_PARTITION
            for value in partition
        )
        return "/".join(
            [
                self.root,
                *(f"{key}={value}" for key, value in zip(self.keys, escaped_values)),
            ]
        )

    def stored(self, partitions: Iterable[tuple]) -> set[tuple]:
        """Return the subset of `partitions` that exist, including empty ones."""
        path_parts = {
            partition: self.folder(partition).rpartition("/")
            for partition in partitions
        }
        parents = list({parent for parent, _, _ in path_parts.values()})
        entries_by_parent = dict(
            zip(
                parents,
                map_concurrently(
                    lambda parent: list_entry_names(self.spark, parent), parents
                ),
            )
        )
        return {
            partition
            for partition, (parent, _, name) in path_parts.items()
            if name in entries_by_parent[parent]
        }

    def read(self, partitions: Iterable[tuple]) -> DataFrame:
        """Read the given partitions, which must exist."""
        partition_dirs = [self.folder(partition) for partition in sorted(partitions)]
        return read_partitions(
            self.spark, self.root, partition_dirs, self.schema
        ).fillna("", list(self.keys))

    def append(self, rows: DataFrame, *, rebalance: bool = True) -> None:
        """Append `rows` to the table."""
        write_partitions(rows, self.root, self.keys, "append", rebalance=rebalance)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[tuple] = (),
        *,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions present in `rows`, leaving the others unchanged.

        Any of `partitions` that receive no rows are truncated but keep their schema.
        """
        expected = set(partitions)
        previous_files = self._files(self.stored(expected))
        write_partitions(rows, self.root, self.keys, "overwrite", rebalance=rebalance)
        # Each write uses new file names, so any remaining old files identify stale partitions without recomputing `rows`.
        stale_partitions = {
            previous_files[path]
            for path in self._files(set(previous_files.values()))
            if path in previous_files
        }
        self.clear(stale_partitions | (expected - self.stored(expected)))

    def clear(self, partitions: set[tuple]) -> None:
        """Truncate each partition to one empty Parquet file, using a single Spark job.

        Dynamic overwrite only replaces partitions that receive rows. Writing a single null as CSV clears a partition
        and leaves a zero-byte file, which readers skip. Each one is then replaced by a schema-only Parquet file.
        """
        if not partitions:
            return
        key_schema = to_arrow_schema(
            StructType([self.schema[key] for key in self.keys])
        )
        partitions_df = self.spark.createDataFrame(
            pa.table(list(zip(*partitions)), key_schema)
        )
        placeholder_df = partitions_df.withColumn(
            "_nothing", F.lit(None).cast("string")
        )
        placeholder_df.write.partitionBy(*self.keys).option(
            "partitionOverwriteMode", "dynamic"
        ).csv(self.root, "overwrite")

        buffer = pa.BufferOutputStream()
        data_fields = [field for field in self.schema if field.name not in self.keys]
        pq.write_table(to_arrow_schema(StructType(data_fields)).empty_table(), buffer)
        empty_parquet_bytes = buffer.getvalue().to_pybytes()

        def replace_placeholders(partition_dir: str) -> None:
            for csv_name in (
                name
                for name in list_entry_names(self.spark, partition_dir)
                if name.endswith(".csv")
            ):
                parquet_path = (
                    f"{partition_dir}/{csv_name.removesuffix('.csv')}.parquet"
                )
                rename(self.spark, f"{partition_dir}/{csv_name}", parquet_path)
                write_small_file(self.spark, parquet_path, empty_parquet_bytes)

        map_concurrently(replace_placeholders, map(self.folder, partitions))

    def _files(self, partitions: set[tuple]) -> dict[str, tuple]:
        """Map each data file to its partition, using Spark to list the directories in parallel."""
        depth = len(self.keys)
        partition_by_dirs = {
            tuple(self.folder(partition).split("/")[-depth:]): partition
            for partition in partitions
        }
        paths = self.read(partitions).inputFiles() if partitions else []
        return {
            path: partition_by_dirs[_parse_partition_folders(path, self.keys)]
            for path in paths
        }


def _parse_partition_folders(file_uri: str, keys: Sequence[str]) -> tuple[str, ...]:
    dir_by_key = {
        name.partition("=")[0]: name for name in unquote(file_uri).split("/")[:-1]
    }
    return tuple(dir_by_key[key] for key in keys)
