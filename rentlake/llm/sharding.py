"""Shard a corpus along a Hilbert curve, so that a filter on any clustering column skips most files.

Each dimension is quantised by rank, which spreads skewed values evenly over its cells. Documents are sorted by the
Hilbert index of their cells, then by id, and split into equal-length runs. The layout is planned on the id and key
columns only, so the texts are shuffled just once, directly to their output files.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.llm.corpus import deduplicate_by_doc_id
from rentlake.llm.hilbert import hilbert_index
from rentlake.llm.running_totals import with_exclusive_running_total
from rentlake.operators.relational import alias_columns, make_struct
from rentlake.operators.sizing import collect_bounded
from rentlake.scratch import materialize
from rentlake.sources.parquet import parquet_writer

MAX_FILES = 2_000_000
_CURVE_BITS = 62
_POINT_DTYPE = np.dtype([("curve", "<i8"), ("doc_id", "<i8")])


@dataclass(frozen=True)
class Shards:
    """A folder with a `rows` table, partitioned by `shard` and `run`, and a `bounds` table of per-run statistics."""

    spark: SparkSession
    root: str

    def rows(self) -> DataFrame:
        """Read every `document` as a struct of its columns, with its dimensions as `keys`, its `shard` and its `slot`."""
        return self.spark.read.parquet(f"{self.root}/rows")

    def bounds(self) -> DataFrame:
        """Read file statistics by `shard` and `run`: `n_rows`, and each key's min (`least`) and max (`greatest`)."""
        return self.spark.read.parquet(f"{self.root}/bounds")

    def files_within(self, **ranges: tuple) -> DataFrame:
        """Return the `shard` and `run` of the files whose key bounds overlap all the given inclusive ranges."""
        files_df = self.bounds()
        for name, (low, high) in ranges.items():
            files_df = files_df.filter(
                (F.col("greatest")[name] >= low) & (F.col("least")[name] <= high)
            )
        return files_df.select("shard", "run")

    def rows_within(self, **ranges: tuple) -> DataFrame:
        """Return the rows with keys within all the given inclusive ranges, skipping files that cannot match."""
        runs = [
            file.run for file in collect_bounded(self.files_within(**ranges), MAX_FILES)
        ]
        rows_df = self.rows().filter(F.col("run").isin(runs))
        for name, (low, high) in ranges.items():
            rows_df = rows_df.filter(F.col("keys")[name].between(low, high))
        return rows_df


def write_hilbert_shards(
    documents_df: DataFrame,
    root: str,
    dimensions: Mapping[str, Column],
    n_shards: int,
    bits: int = 6,
    rows_per_file: int = 50_000,
) -> Shards:
    """Write all documents to a new folder as `n_shards` shards whose row counts differ by at most one.

    `dimensions` are column expressions of any sortable type, each bucketed into `2 ** bits` cells. `slot` is a row's
    zero-based position within its shard in Hilbert order. Each shard is written as runs of at most `rows_per_file`
    rows, one per task, so shards can be any size. The layout is independent of input partitioning.

    Nulls sort first in each dimension. Rows in the same cell are always ordered by id, and texts are stored unchanged,
    including nulls. Rows with a null id are dropped and rows are deduplicated by id. All input columns are nested
    in `document` to avoid name collisions. Empty input produces empty tables.
    """
    if not (
        dimensions
        and 0 < bits * len(dimensions) <= _CURVE_BITS
        and n_shards > 0
        and rows_per_file > 0
    ):
        raise ValueError(
            f"Expected some shards, and dimensions with 1 to {_CURVE_BITS} bits together."
        )
    rows_df = deduplicate_by_doc_id(documents_df).select(
        F.col("doc_id").cast("bigint"),
        make_struct(**dimensions).alias("keys"),
        F.struct("*").alias("document"),
    )
    keys_df = materialize(rows_df.drop("document"))
    cells = [
        _bucketize(F.col("keys")[name], boundaries)
        for name, boundaries in _compute_cell_boundaries(keys_df, bits).items()
    ]
    file_boundaries = _compute_file_boundaries(
        keys_df, cells, bits, n_shards, rows_per_file
    )

    run_row_number = F.row_number().over(
        Window.partitionBy("run").orderBy("curve", "doc_id")
    )
    assigned_df = rows_df.withColumn(
        "place", _assign_file(documents_df.sparkSession, file_boundaries, cells, bits)
    ).select("*", "place.*")
    output_df = assigned_df.select(
        "document",
        "keys",
        (F.col("first_slot") + run_row_number - 1).alias("slot"),
        "shard",
        "run",
    )
    writer = parquet_writer(
        output_df.sortWithinPartitions("shard", "run", "slot"), "errorifexists"
    )
    # An empty partitioned table would have no file to store its schema.
    (writer.partitionBy("shard", "run") if len(file_boundaries) else writer).option(
        "compression", "zstd"
    ).save(f"{root}/rows")

    shards = Shards(documents_df.sparkSession, root)
    min_keys, max_keys = (
        {name: agg_fn(F.col("keys")[name]) for name in dimensions}
        for agg_fn in (F.min, F.max)
    )
    aggregations = {
        "n_rows": F.count("*"),
        "least": make_struct(**min_keys),
        "greatest": make_struct(**max_keys),
    }
    bounds_df = shards.rows().groupBy("shard", "run").agg(*alias_columns(aggregations))
    parquet_writer(bounds_df, "errorifexists").save(f"{root}/bounds")
    return shards


def _compute_cell_boundaries(keys_df: DataFrame, bits: int) -> dict[str, list[Column]]:
    """Compute exact quantiles for each dimension: the inclusive upper bound of every cell except the last."""
    fields = keys_df.schema["keys"].dataType.fields
    value_cols = [f"value_{dim_idx}" for dim_idx in range(len(fields))]
    grouped = (
        keys_df.select("keys.*")
        .toDF(*value_cols)
        .groupingSets([[value_col] for value_col in value_cols], *value_cols)
    )
    counts_df = materialize(
        grouped.agg(F.grouping_id().alias("dimension"), F.count("*").alias("rows"))
    )
    ranked_df, total = with_exclusive_running_total(
        counts_df, ["dimension", *value_cols], "rows", "before"
    )
    # The running total continues across dimensions, so it counts every row once per dimension.
    n_rows = max(total // len(fields), 1)
    first_cell, next_cell = (
        F.expr(f"({rank}) * {2**bits} DIV {n_rows}")
        for rank in ("before", "before + rows")
    )
    boundaries_df = ranked_df.select(
        first_cell.alias("cell"), next_cell.alias("next"), *value_cols
    ).filter(next_cell > first_cell)
    boundaries = {field.name: [] for field in fields}
    for row in sorted(
        collect_bounded(boundaries_df, len(fields) * 2**bits), key=lambda row: row.cell
    ):
        dim_idx = row.cell >> bits
        boundary = F.lit(row[value_cols[dim_idx]]).cast(fields[dim_idx].dataType)
        boundaries[fields[dim_idx].name] += [boundary] * (row.next - row.cell)
    return {name: upper_bounds[:-1] for name, upper_bounds in boundaries.items()}


def _bucketize(value: Column, boundaries: Sequence[Column]) -> Column:
    """Return the bucket index of `value`, which is the number of boundaries below it."""
    if not boundaries:
        return F.lit(0)
    boundaries_below = F.filter(
        F.array(*boundaries),
        lambda boundary: value.isNotNull() & (boundary.isNull() | (boundary < value)),
    )
    return F.size(boundaries_below)


def _compute_file_boundaries(
    keys_df: DataFrame,
    cells: Sequence[Column],
    bits: int,
    n_shards: int,
    rows_per_file: int,
) -> pa.Table:
    """Return the `curve` index, `doc_id`, `shard` and `slot` of the first row of every file, in order."""

    @F.arrow_udf("bigint")
    def compute_curve_index(*axes: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(axes, bits))

    points_df = materialize(
        keys_df.select(
            "doc_id", compute_curve_index(*cells).alias("curve"), F.lit(1).alias("rows")
        )
    )
    ranked_df, total = with_exclusive_running_total(
        points_df, ["curve", "doc_id"], "rows", "rank"
    )
    if n_shards + total // rows_per_file > MAX_FILES:
        raise ValueError(f"That would be over {MAX_FILES} files. Raise rows_per_file.")
    sharded_df = ranked_df.withColumn(
        "shard", F.expr(f"rank * {n_shards} DIV {max(total, 1)}")
    )
    slots_df = sharded_df.withColumn(
        "slot", F.expr(f"rank - (shard * {total} + {n_shards - 1}) DIV {n_shards}")
    )
    return slots_df.filter(F.col("slot") % rows_per_file == 0).toArrow().sort_by("rank")


def _assign_file(
    spark: SparkSession, file_boundaries: pa.Table, cells: Sequence[Column], bits: int
) -> Column:
    """Return a struct with the row's `curve` index and the `run`, `shard` and `first_slot` of its output file."""
    broadcast_boundaries = spark.sparkContext.broadcast(file_boundaries)

    @F.arrow_udf("curve bigint, run int, shard int, first_slot bigint")
    def lookup_file(doc_ids: pa.Array, *axes: pa.Array) -> pa.Array:
        boundaries = broadcast_boundaries.value
        curve_index = hilbert_index(axes, bits)
        starts = np.rec.fromarrays(
            [boundaries["curve"], boundaries["doc_id"]], _POINT_DTYPE
        )
        run = (
            np.searchsorted(
                starts, np.rec.fromarrays([curve_index, doc_ids], _POINT_DTYPE), "right"
            )
            - 1
        )
        shard = boundaries["shard"].to_numpy()[run]
        first_slot = boundaries["slot"].to_numpy()[run]
        fields = [curve_index, run.astype(np.int32), shard.astype(np.int32), first_slot]
        return pa.StructArray.from_arrays(
            fields, ["curve", "run", "shard", "first_slot"]
        )

    return lookup_file(F.col("doc_id"), *cells)
