"""Readers and writers for plain Parquet tables, including configuration tables."""

from pyspark.sql import DataFrame, SparkSession

from rentlake.operators.sizing import collect_bounded
from rentlake.schemas import TABLE_SCHEMAS
from rentlake.sources.parquet import empty_dataframe, parquet_writer
from rentlake.spec import NumberRule

MAX_CONFIGURATION_ROWS = 10_000


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, inferring the schema. Raise an error if the path does not exist."""
    return spark.read.parquet(path)


def scan_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at `path` with the declared schema for `table_name`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def scan_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the captured result pages at `path`."""
    return scan_table(spark, path, "page_captures")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` from `data_dir` with its declared schema."""
    return scan_table(spark, f"{data_dir}/{table_name}.parquet", table_name)


def empty_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Create an empty DataFrame with the declared schema for `table_name`."""
    return empty_dataframe(spark, TABLE_SCHEMAS[table_name])


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and read it back."""
    parquet_writer(df, "overwrite").save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_selectors(selectors: DataFrame) -> dict[str, str]:
    """Collect a `selectors` table into a spec's mapping of field names to class lists."""
    rows = collect_bounded(selectors, MAX_CONFIGURATION_ROWS)
    return {row.field_name: row.class_list for row in sorted(rows)}


def load_feature_rules(patterns: DataFrame) -> dict[str, NumberRule]:
    """Collect a `feature_patterns` table into one `NumberRule` per feature."""
    rows = collect_bounded(patterns, MAX_CONFIGURATION_ROWS)
    return {
        row.feature_name: NumberRule(row.regex, default=row.default_value)
        for row in rows
    }
