"""Readers for Parquet files with schema drift. Each input row holds one file's bytes or path."""

from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions.paths import parse_snapshot_path, safe_join_path
from rentlake.operators.sizing import repartition_small_scan
from rentlake.schemas import (
    LISTING_COLUMNS,
    LISTING_SCHEMA,
    LISTING_TYPES,
    SNAPSHOT_KEYS,
    SNAPSHOT_SCHEMA,
)
from rentlake.scratch import materialize
from rentlake.sources.folders import qualify_path
from rentlake.sources.task_files import open_file

_ARROW_TYPES = {"double": pa.float64(), "string": pa.string(), "bigint": pa.int64()}
LISTING_ARROW_SCHEMA = pa.schema(
    {name: _ARROW_TYPES[type_name] for name, type_name in LISTING_TYPES.items()}
)
_CONVERTIBLE_TYPE_CHECKS = (
    *(pa.types.is_integer, pa.types.is_floating, pa.types.is_decimal),
    *(
        pa.types.is_string,
        pa.types.is_large_string,
        pa.types.is_string_view,
        pa.types.is_binary,
    ),
)
_READ_ERRORS = (pa.ArrowException, OSError, UnicodeDecodeError)
_ROWS_PER_BATCH = 65_536


def scan_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recursively read each file in `archive_dir` as a row of `file_path`, `modified_at` and `file_bytes`.

    Spark lists zero-byte files but does not scan them. They indicate a failed collector write and must be
    reported, so they are added back from the file listing with a null `modified_at`.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(archive_dir)
    )
    scanned = files.select(
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").alias("file_bytes"),
    )
    paths = pa.array(
        (unquote(uri).replace(":///", ":/", 1) for uri in files.inputFiles()),
        pa.string(),
    )
    empty_files = spark.createDataFrame(pa.table({"file_path": paths})).join(
        scanned, "file_path", "left_anti"
    )
    return scanned.unionByName(
        materialize(empty_files).withColumn("file_bytes", F.lit(b"")),
        allowMissingColumns=True,
    )


def read_snapshot_files(files: DataFrame) -> DataFrame:
    """Read dated files, casting to the listing schema and numbering each file's rows in `row_no`.

    Website and run date are parsed from the path. Values that cannot be cast losslessly become null. A file that
    yields no rows produces one placeholder row with a `reason` of 'misnamed', 'unreadable' or 'empty'.
    """
    keyed_files = repartition_small_scan(files).select(
        "file_path", parse_snapshot_path("file_path").alias("named"), "file_bytes"
    )
    return keyed_files.select("file_path", "named.*", "file_bytes").mapInArrow(
        _unpack_files,
        f"file_path string, {SNAPSHOT_SCHEMA}, reason string, row_no bigint, {LISTING_SCHEMA}",
    )


def read_files_under(files: DataFrame, root: str) -> DataFrame:
    """Read each `file_path` under `root`, casting as in `read_snapshot_files`. The files must be valid Parquet.

    `column_types` lists every column in the source file with its physical type, e.g. 'price:double,area:int64'.
    """
    resolved_paths = repartition_small_scan(files).select(
        "file_path", safe_join_path(qualify_path(files.sparkSession, root), "file_path")
    )
    schema = f"file_path string, column_types string, row_no bigint, {LISTING_SCHEMA}"
    return resolved_paths.toDF("file_path", "location").mapInArrow(
        _unpack_stored_files, schema
    )


def try_open_parquet(source: pa.NativeFile) -> pq.ParquetFile | None:
    """Open `source` as Parquet, or return None if any of it is unreadable. Validation is batched to limit memory use."""
    try:
        file = pq.ParquetFile(source)
        for batch in file.iter_batches(_ROWS_PER_BATCH, use_threads=False):
            batch.validate()
        return file
    except _READ_ERRORS:
        return None


def summarize_schema_drift(files: DataFrame) -> DataFrame:
    """Return the file count and first path in sort order for each listing column and Parquet physical type."""
    physical_types = F.arrow_udf(_read_physical_types, "map<string,string>")(
        "file_bytes"
    )
    column_types = repartition_small_scan(files).select(
        "file_path", F.explode_outer(physical_types).alias("column_name", "stored_type")
    )
    return column_types.groupBy("column_name", "stored_type").agg(
        F.count("*").alias("files"), F.min("file_path").alias("first_path")
    )


def _unpack_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, content in enumerate(batch["file_bytes"]):
            metadata_columns = {
                name: batch[name][index] for name in ["file_path", *SNAPSHOT_KEYS]
            }
            file = (
                try_open_parquet(pa.BufferReader(content.as_buffer()))
                if metadata_columns["website"].is_valid
                else None
            )
            if file and file.metadata.num_columns and file.metadata.num_rows:
                reason = None
                file_batches = file.iter_batches(_ROWS_PER_BATCH, use_threads=False)
            else:
                reason = (
                    "empty"
                    if file
                    else (
                        "unreadable"
                        if metadata_columns["website"].is_valid
                        else "misnamed"
                    )
                )
                file_batches = [pa.record_batch({"placeholder": [None]})]
            yield from _to_listing_batches(
                file_batches,
                {**metadata_columns, "reason": pa.scalar(reason, pa.string())},
            )


def _unpack_stored_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_row in (row for batch in batches for row in batch.to_pylist()):
        with open_file(file_row["location"]) as source:
            file = pq.ParquetFile(source)
            column_types = ",".join(
                f"{name}:{physical_type}"
                for name, physical_type in _physical_types(file)
            )
            metadata_columns = {
                "file_path": pa.scalar(file_row["file_path"]),
                "column_types": pa.scalar(column_types),
            }
            yield from _to_listing_batches(
                file.iter_batches(_ROWS_PER_BATCH, use_threads=False), metadata_columns
            )


def _to_listing_batches(
    file_batches: Iterable[pa.RecordBatch], metadata_columns: dict[str, pa.Scalar]
) -> Iterator[pa.RecordBatch]:
    """Yield one file's batches with metadata columns, `row_no` and the listing columns cast to their declared types."""
    row_offset = 0
    for batch in file_batches:
        columns = {
            name: pa.repeat(value, len(batch))
            for name, value in metadata_columns.items()
        }
        columns["row_no"] = pa.arange(row_offset, row_offset + len(batch))
        for field in LISTING_ARROW_SCHEMA:
            field_indices = batch.schema.get_all_field_indices(field.name)
            columns[field.name] = _try_cast_array(
                (
                    batch.column(field_indices[0])
                    if field_indices
                    else pa.nulls(len(batch))
                ),
                field.type,
            )
        yield pa.record_batch(columns)
        row_offset += len(batch)


def _read_physical_types(contents: pa.Array) -> pa.Array:
    def read_column_types(content: pa.BinaryScalar) -> list[tuple[str, str]]:
        file = try_open_parquet(pa.BufferReader(content.as_buffer()))
        if file is None:
            return [(name, "unreadable") for name in LISTING_COLUMNS]
        column_types = dict(_physical_types(file))
        return [(name, column_types.get(name, "absent")) for name in LISTING_COLUMNS]

    return pa.array(
        [read_column_types(content) for content in contents],
        pa.map_(pa.string(), pa.string()),
    )


def _physical_types(file: pq.ParquetFile) -> list[tuple[str, str]]:
    return [(column.path, column.physical_type.lower()) for column in file.schema]


def _try_cast_array(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast numeric and string values losslessly. Failed casts and values of unsupported types become null."""
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    if not any(type_check(values.type) for type_check in _CONVERTIBLE_TYPE_CHECKS):
        return pa.nulls(len(values), target_type)
    if pa.types.is_floating(values.type) and not pa.types.is_floating(target_type):
        values = values.cast(pa.float64())
        values = pc.if_else(pc.is_nan(values), None, values)
    try:
        return values.cast(target_type)
    except pa.ArrowException:
        return pa.array(
            [_try_cast_value(value, target_type) for value in values], target_type
        )


def _try_cast_value(value: pa.Scalar, target_type: pa.DataType):
    try:
        return value.cast(target_type).as_py()
    except pa.ArrowException:
        return None
