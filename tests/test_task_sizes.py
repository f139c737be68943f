"""Test that jobs that sort or group their entire input scale by task count rather than task size."""

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rentlake.market.rents import rolling_rent_trend
from rentlake.operators.cleaning import dedupe_listings
from rentlake.operators.sizing import max_group_size
from rentlake.plans.backfill import Backfill
from rentlake.plans.compaction import compact_zone, get_file_stats
from rentlake.queries.market import fill_snapshot_gaps
from rentlake.schemas import SNAPSHOT_KEYS
from rentlake.session import ROWS_PER_TASK, limit_task_size
from rentlake.sources.partitioned import PartitionedTable
from rentlake.sources.zones import Zone
from tests.builders import make_arrow_table, day, listing
from tests.support import collect_tuples


def generate_padded_listings() -> pa.Table:
    """Return two copies each of 2,000 listings, padded to 48 MB in total with a dummy URL."""
    rows = (
        listing(row_id, price=row_id // 2 + 1.0, area=1, search_url="x" * 12_000)
        for row_id in range(4000)
    )
    return make_arrow_table("raw_listings", rows)


def write_uncompressed(table: pa.Table, directory: Path) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table,
        directory / "rows.parquet",
        row_group_size=100,
        compression="none",
        use_dictionary=False,
    )
    return str(directory)


@pytest.fixture
def most_tasks(spark, request) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the maximum task count of any stage the test has run so far."""
    tracker = spark.sparkContext.statusTracker()
    job_group = request.node.name

    def get_max_task_count() -> int:
        stage_ids = (
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        )
        return max(
            info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
        )

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_max_task_count
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_limit_task_size_scales_shuffle_partitions_and_restores_conf(spark):
    original_conf = spark.conf.getAll
    with limit_task_size(spark, 40 * ROWS_PER_TASK):
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) >= 40
    assert spark.conf.getAll == original_conf


def test_backfill_copies_and_reconciles_in_small_tasks(spark, tmp_path, most_tasks):
    write_uncompressed(
        generate_padded_listings().drop_columns(SNAPSHOT_KEYS),
        tmp_path / f"raw/website=site0/run_date={day(1)}",
    )
    roots = (str(tmp_path / name) for name in ("raw", "processed", "ledger"))
    reconciliation = Backfill(spark, *roots, day(1), day(1)).run()
    assert collect_tuples(reconciliation) == [
        ("site0", day(1), 4000, 4000, 4000, 2000.0 * 2001)
    ]
    assert most_tasks() >= 6
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("processed/*/*/*.parquet")
        )
        <= 800
    )


def test_compaction_limits_rows_per_task(spark, tmp_path, monkeypatch):
    max_partition_sizes = []

    def measure_and_replace(
        table, df, *args, replace=PartitionedTable.replace, **kwargs
    ):
        max_partition_sizes.append(
            max_group_size(df.select(F.spark_partition_id().alias("task")), ["task"])
        )
        replace(table, df, *args, **kwargs)

    zone = Zone(spark, str(tmp_path))
    day_offset = (F.col("id") % 20).cast("int")
    columns = {
        "website": F.lit("site0"),
        "run_date": F.date_add(F.lit(day(1)), day_offset),
        "price": F.lit(1.0),
    }
    zone.append(
        spark.range(0, 2_000_000, 1, 2).withColumns(columns).drop("id"), rebalance=False
    )
    monkeypatch.setattr(PartitionedTable, "replace", measure_and_replace)
    compact_zone(zone)
    assert max(max_partition_sizes) <= ROWS_PER_TASK
    assert (
        zone.read().count() == 2_000_000
        and collect_tuples(get_file_stats(zone), "files") == [(1,)] * 20
    )


def test_rent_trend_runs_in_small_tasks(spark, tmp_path, most_tasks):
    trend = rolling_rent_trend(
        spark.read.parquet(write_uncompressed(generate_padded_listings(), tmp_path))
    )
    assert collect_tuples(trend) == [("Cidade 0", day(1), 4000, 1000.5, None)]
    assert most_tasks() >= 6


def test_deduplication_runs_in_small_tasks(spark, tmp_path, most_tasks):
    deduped_df = dedupe_listings(
        spark.read.parquet(write_uncompressed(generate_padded_listings(), tmp_path))
    )
    assert collect_tuples(deduped_df, "row_id", "copies") == [
        (row_id, 2) for row_id in range(0, 4000, 2)
    ]
    assert most_tasks() >= 6


def test_gap_filling_runs_in_small_tasks(spark, tmp_path, most_tasks):
    write_uncompressed(generate_padded_listings(), tmp_path / "raw_listings.parquet")
    filled_df = fill_snapshot_gaps(spark, str(tmp_path))
    assert collect_tuples(filled_df, "run_date", "price", "origin") == [
        (day(1), 1.0, "seen")
    ]
    assert most_tasks() >= 6
