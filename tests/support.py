"""Test helpers for loading tables as Python objects and comparing query results."""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rentlake.queries.catalog import QUERIES
from rentlake.queries.sql import load_equivalent_sql


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(
        tuple(row.values()) for row in collect_rows(df.select(*columns or "*"))
    )


def run_duckdb_query(data_dir: str, name: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(load_equivalent_sql(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


@contextmanager
def running_queries(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> Iterator[dict[str, Future]]:
    """Yield a future for each named catalog query. Queries run concurrently because small jobs leave most cores idle."""

    @inheritable_thread_target(spark)
    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(run_query, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def counted_rows(spark: SparkSession) -> Iterator[Counter[str]]:
    """Count input (`read`) and shuffle write (`shuffled`) records for jobs in the block. Counts are set on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    for stage in map(
        jvm_sc.statusStore().lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    ):
        counts.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


def get_selected_names(request: pytest.FixtureRequest, test: Callable) -> list[str]:
    """Return the `name` parameter values selected for `test` in this pytest session."""
    return list(
        dict.fromkeys(
            item.callspec.params["name"]
            for item in request.session.items
            if item.function is test
        )
    )


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[dict]) -> None:
    """Assert that columns and rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected, columns = list(expected), table.column_names
    assert all(sorted(row) == sorted(columns) for row in expected[:1])
    actual_rows = _sort_rows(tuple(row.values()) for row in table.to_pylist())
    expected_rows = _sort_rows(tuple(row[name] for name in columns) for row in expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_with_tolerance, expected_row))
    assert len(actual_rows) == len(expected_rows)


def _with_tolerance(value):
    return (
        pytest.approx(value, rel=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        (tuple(map(_to_naive_utc, row)) for row in rows),
        key=lambda row: list(map(_sort_key, row)),
    )


def _sort_key(value) -> tuple:
    is_missing = value is None or (isinstance(value, float) and math.isnan(value))
    return (0, str(value)) if is_missing else (1, value)


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )
