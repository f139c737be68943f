"""Data lake zones: Parquet tables with one partition, called a snapshot, per website and run date."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from rentlake.operators.relational import filter_unseen_rows
from rentlake.schemas import SNAPSHOT_KEYS, SNAPSHOT_SCHEMA
from rentlake.sources.folders import (
    map_concurrently,
    list_entry_names,
    exists,
    list_partition_values,
    qualify_path,
)
from rentlake.sources.parquet import list_partition_files
from rentlake.sources.partitioned import (
    MAX_PARTITIONS_PER_JOB,
    PartitionedTable,
    unescape_partition_value,
    collect_partitions,
)
from rentlake.sources.task_files import is_reachable, open_file

# Compaction stores backups in this zone subdirectory. A backup with a plan but no completion marker is still needed.
COMPACTIONS = "_compactions"
PLAN = "plan.json"
END_MARK = "finished"


class Snapshot(NamedTuple):
    """The partition key for one website and run date."""

    website: str
    run_date: date


class MissingSnapshotError(FileNotFoundError):
    """Raised when a requested zone or snapshot has never been written."""


class SchemaConflictError(TypeError):
    """Raised when snapshots read together have incompatible types for the same column."""


def collect_snapshots(rows: DataFrame) -> set[Snapshot]:
    """Collect the distinct snapshot keys in `rows`."""
    return {Snapshot(*key) for key in collect_partitions(rows, SNAPSHOT_KEYS)}


def snapshots_to_dataframe(
    spark: SparkSession, snapshots: Iterable[Snapshot]
) -> DataFrame:
    """Convert snapshot keys to a DataFrame with `website` and `run_date` columns."""
    schema = pa.schema({"website": pa.string(), "run_date": pa.date32()})
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(SNAPSHOT_KEYS, key)) for key in snapshots], schema
        )
    )


@dataclass(frozen=True)
class Zone:
    """A table of snapshots under `root`, partitioned as `website=<site>/run_date=<day>/`.

    `schema` includes `website` and `run_date`. If omitted, each snapshot's schema is inferred from its own files.
    """

    spark: SparkSession
    root: str
    schema: StructType | None = None

    def require(self) -> None:
        """Raise `MissingSnapshotError` if the zone does not exist."""
        if not exists(self.spark, self.root):
            raise MissingSnapshotError(f"There is no zone at {self.root}.")

    def snapshots(self) -> set[Snapshot]:
        """List all stored snapshots, including empty ones, without opening any data files."""
        sites = list(list_partition_values(self.spark, self.root, "website"))
        site_days = map_concurrently(
            lambda site: list_partition_values(
                self.spark, f"{self.root}/website={site}", "run_date"
            ),
            sites,
        )
        if sum(map(len, site_days)) > MAX_PARTITIONS_PER_JOB:
            raise ValueError(
                f"{self.root} has over {MAX_PARTITIONS_PER_JOB} snapshots. Name those that you need."
            )
        return {
            Snapshot(unescape_partition_value(site), date.fromisoformat(day))
            for site, days in zip(sites, site_days)
            for day in days
        }

    def stored(self, snapshots: Iterable[Snapshot]) -> set[Snapshot]:
        """Return the subset of `snapshots` that exist in the zone."""
        return {Snapshot(*key) for key in self._table().stored(snapshots)}

    def files(self, snapshots: Iterable[Snapshot]) -> DataFrame:
        """List the `file_path` and `file_size` of each data file in the given stored snapshots."""
        table = self._table(StructType.fromDDL(SNAPSHOT_SCHEMA))
        partition_dirs = [table.folder(snapshot) for snapshot in sorted(snapshots)]
        return list_partition_files(
            self.spark, self.root, partition_dirs, table.schema
        ).fillna("", "website")

    def by_schema(
        self, snapshots: Iterable[Snapshot]
    ) -> list[tuple[set[Snapshot], DataFrame]]:
        """Group snapshots by stored schema, and return each group with its rows in that schema.

        Raises `MissingSnapshotError` if a requested snapshot does not exist.
        """
        requested = set(snapshots)
        if missing := requested - self.stored(requested):
            website, run_date = min(missing)
            raise MissingSnapshotError(
                f"{self.root} lacks {len(missing)} snapshot(s), first {website} {run_date}."
            )
        return self._scan(requested)

    def read(self, snapshots: Iterable[Snapshot] | None = None) -> DataFrame:
        """Read the given snapshots (all by default), raising an error if the zone or a snapshot is missing.

        Columns missing from a snapshot are filled with nulls, and numeric columns are promoted to their widest type.
        """
        if snapshots is None:
            self.require()
        groups = (
            self._scan(self.snapshots())
            if snapshots is None
            else self.by_schema(snapshots)
        )
        return merge_schemas([df for _, df in groups])

    def read_existing(self, snapshots: Iterable[Snapshot]) -> DataFrame:
        """Read the given snapshots, skipping any that do not exist."""
        return merge_schemas([df for _, df in self._scan(self.stored(snapshots))])

    def replace(
        self,
        rows: DataFrame,
        snapshots: Iterable[Snapshot] = (),
        *,
        rebalance: bool = True,
    ) -> None:
        """Overwrite every snapshot present in `rows`, leaving the others unchanged.

        Entries in `snapshots` that receive no rows are written as empty snapshots that preserve the schema.
        """
        self._writable(rows.schema).replace(rows, snapshots, rebalance=rebalance)

    def append(self, rows: DataFrame, *, rebalance: bool = True) -> None:
        """Append all `rows` to their snapshots."""
        self._writable(rows.schema).append(rows, rebalance=rebalance)

    def append_new(self, rows: DataFrame, id_columns: Sequence[str]) -> None:
        """Deduplicate and append rows whose ID is not yet in their snapshot. Rows sharing an ID must be identical.

        The call is idempotent, even after a partial write. Only the ID columns of the affected snapshots
        are read.
        """
        existing_df = Zone(self.spark, self.root, rows.schema).read_existing(
            collect_snapshots(rows)
        )
        self.append(filter_unseen_rows(rows, existing_df, id_columns))

    def add_empty(self, snapshots: set[Snapshot]) -> None:
        """Create any missing `snapshots` as empty partitions with the zone's schema."""
        self._writable(self.schema).clear(snapshots - self.stored(snapshots))

    def unfinished_compactions(self) -> list[str]:
        """List the directories of compactions that were interrupted while replacing snapshots."""
        parent_dir = f"{self.root}/{COMPACTIONS}"
        compaction_dirs = (
            f"{parent_dir}/{name}" for name in list_entry_names(self.spark, parent_dir)
        )
        return [
            path
            for path in compaction_dirs
            if list_entry_names(self.spark, path) & {PLAN, END_MARK} == {PLAN}
        ]

    def _table(self, schema: StructType | None = None) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.root, schema or self.schema, SNAPSHOT_KEYS
        )

    def _writable(self, schema: StructType) -> PartitionedTable:
        if self.unfinished_compactions():
            raise RuntimeError(
                f"A compaction of {self.root} was stopped. Run it again before writing."
            )
        return self._table(schema)

    def _scan(self, snapshots: set[Snapshot]) -> list[tuple[set[Snapshot], DataFrame]]:
        groups = (
            [snapshots]
            if self.schema or len(snapshots) < 2
            else self._group_by_footers(snapshots)
        )
        return [
            (group, self._table(self.schema or self._stored_schema(group)).read(group))
            for group in groups
        ]

    def _group_by_footers(self, snapshots: set[Snapshot]) -> list[set[Snapshot]]:
        """Group snapshots by the schemas in their Parquet footers.

        Tasks read all footers directly. If only Spark can access the filesystem, it infers each snapshot's schema.
        """
        if is_reachable(qualify_path(self.spark, self.root)):
            files_df = self.files(snapshots).coalesce(
                self.spark.sparkContext.defaultParallelism
            )
            hashed_df = files_df.withColumn(
                "columns",
                F.xxhash64(F.arrow_udf(_describe_columns, "string")("file_path")),
            )
            fingerprints_df = hashed_df.groupBy(SNAPSHOT_KEYS).agg(
                F.xxhash64(F.sort_array(F.collect_set("columns")))
            )
            fingerprints = {
                Snapshot(website, day): fingerprint
                for website, day, fingerprint in fingerprints_df.collect()
            }
        else:
            fingerprints = dict(
                zip(
                    snapshots,
                    map_concurrently(
                        lambda key: self._stored_schema({key}).json(), snapshots
                    ),
                )
            )
        groups = defaultdict(set)
        for snapshot in sorted(snapshots):
            groups[fingerprints.get(snapshot)].add(snapshot)
        return list(groups.values())

    def _stored_schema(self, schema_group: set[Snapshot]) -> StructType:
        reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        data_fields = (
            reader.parquet(self._table().folder(max(schema_group))).schema.fields
            if schema_group
            else []
        )
        return StructType(StructType.fromDDL(SNAPSHOT_SCHEMA).fields + data_fields)


def merge_schemas(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name, allowing missing columns. A column's types may differ only if all are numeric."""
    column_types = defaultdict(set)
    for field in (field for df in dfs for field in df.schema):
        column_types[field.name].add(
            "a number"
            if isinstance(field.dataType, NumericType)
            else field.dataType.simpleString()
        )
    if conflicts := [
        f"{name} is {' or '.join(sorted(types))}"
        for name, types in column_types.items()
        if len(types) > 1
    ]:
        raise SchemaConflictError(
            f"These snapshots must be read apart: {'; '.join(conflicts)}."
        )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def write_zone(rows: DataFrame, root: str, snapshots: Iterable[Snapshot] = ()) -> Zone:
    """Write `rows` to the zone at `root` using `Zone.replace`, and return the zone."""
    zone = Zone(rows.sparkSession, root, rows.schema)
    zone.replace(rows, snapshots)
    return zone


def read_snapshots(
    spark: SparkSession, root: str, snapshots: Iterable[Snapshot]
) -> DataFrame:
    """Read the given snapshots with the schema inferred from their files, raising an error if any is missing."""
    return Zone(spark, root).read(snapshots)


def read_snapshot(
    spark: SparkSession, root: str, website: str, run_date: date
) -> DataFrame:
    """Read the snapshot for one website and run date. See `read_snapshots`."""
    return read_snapshots(spark, root, [Snapshot(website, run_date)])


def _describe_columns(file_uris: pa.Array) -> pa.Array:
    def read_schema_string(file_uri: str) -> str:
        with open_file(unquote(file_uri)) as file:
            return repr(
                [(field.name, str(field.type)) for field in pq.read_schema(file)]
            )

    return pa.array(map(read_schema_string, file_uris.to_pylist()), pa.string())
