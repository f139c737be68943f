"""A versioned table that stays readable while individual buckets are updated."""

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlake.sources.folders import (
    list_partition_values,
    publish_small_file,
    read_small_file,
)
from rentlake.sources.partitioned import PartitionedTable, collect_partitions

_PARTITION_KEYS = ["side", "bucket"]


def collect_buckets(rows: DataFrame) -> set[int]:
    """Collect the distinct `bucket` values in `rows`."""
    return {bucket for (bucket,) in collect_partitions(rows, ["bucket"])}


@dataclass(frozen=True)
class VersionedTable:
    """A table with a fixed number of double-buffered `buckets` and one manifest file per version.

    Each bucket has two directories (sides), and the manifest records which is active. A commit overwrites the
    inactive sides of its buckets and then publishes the next manifest. An interruption at any point therefore leaves
    the previous version intact, and storage never exceeds twice the table's size. Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str
    buckets: int = 16

    def bucket_of(self, *keys: Column | str) -> Column:
        """Return the `bucket` column, computed by hashing the given keys."""
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).alias("bucket")

    def version(self) -> int:
        """Return the latest version number, or 0 if nothing has been committed."""
        return max(
            map(
                int,
                list_partition_values(self.spark, f"{self.root}/versions", "version"),
            ),
            default=0,
        )

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets (all by default) from the latest version."""
        if not (version := self.version()):
            raise FileNotFoundError(f"There is no finished version in {self.root}.")
        schema, active_sides = self._describe(version)
        partitions = [
            (side, bucket)
            for bucket, side in active_sides.items()
            if buckets is None or bucket in buckets
        ]
        return self._folders(schema).read(partitions).drop("side")

    def commit(
        self, rows: DataFrame, buckets: Collection[int], version: int | None = None
    ) -> None:
        """Commit a version that replaces `buckets` with `rows`. Every row's `bucket` must be in `buckets`.

        Other buckets' files are left unchanged. The version number is incremented, unless a higher one is given.
        """
        current_version = self.version()
        active_sides = self._describe(current_version)[1] if current_version else {}
        new_sides = {bucket: 1 - active_sides.get(bucket, 1) for bucket in buckets}
        on_second_side = F.col("bucket").isin(
            [bucket for bucket, side in new_sides.items() if side]
        )
        output_df = rows.withColumn("side", on_second_side.cast("int"))
        self._folders(output_df.schema).replace(
            output_df, [(side, bucket) for bucket, side in new_sides.items()]
        )
        manifest = {
            "buckets": self.buckets,
            "schema": output_df.schema.jsonValue(),
            "sides": active_sides | new_sides,
        }
        publish_small_file(
            self.spark,
            self._version_file(version or current_version + 1),
            json.dumps(manifest).encode(),
        )

    def _describe(self, version: int) -> tuple[StructType, dict[int, int]]:
        manifest = json.loads(read_small_file(self.spark, self._version_file(version)))
        if manifest["buckets"] != self.buckets:
            raise ValueError(
                f"{self.root} was written with {manifest['buckets']} buckets, not {self.buckets}."
            )
        return StructType.fromJson(manifest["schema"]), {
            int(bucket): side for bucket, side in manifest["sides"].items()
        }

    def _folders(self, schema: StructType) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.root}/rows", schema, _PARTITION_KEYS
        )

    def _version_file(self, version: int) -> str:
        return f"{self.root}/versions/version={version}"
