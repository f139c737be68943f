"""Undated exports of a listing table. Each export is a directory of part files written in parallel."""

from pyspark.sql import DataFrame, SparkSession

from rentlake.schemas import LISTING_SCHEMA
from rentlake.sources.parquet import parquet_writer

# Use RFC 4180 quoting and preserve whitespace; Spark's defaults would trim values and escape with backslashes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(rows: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV files that have a header. Nulls and empty strings are both written as empty fields."""
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def export_parquet(rows: DataFrame, path: str) -> None:
    """Overwrite `path` with unpartitioned Parquet files."""
    parquet_writer(rows, "overwrite").save(path)


def read_csv_export(
    spark: SparkSession, path: str, schema: str = LISTING_SCHEMA
) -> DataFrame:
    """Read the output of `export_csv`. Empty fields are read as null."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def read_parquet_export(
    spark: SparkSession, path: str, schema: str = LISTING_SCHEMA
) -> DataFrame:
    """Read the output of `export_parquet`."""
    return spark.read.schema(schema).parquet(path)
