import json
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from rentlake.cli import main
from rentlake.plans.compaction import compact_zone, get_file_stats
from rentlake.sources.partitioned import PartitionedTable
from rentlake.sources.zones import (
    COMPACTIONS,
    PLAN,
    Snapshot,
    Zone,
    read_snapshot,
    write_zone,
)
from tests.builders import day, make_dataframe, listing
from tests.support import counted_rows, collect_tuples


@pytest.fixture
def zone(spark, tmp_path) -> Zone:
    """Create a zone with two three-file snapshots (one with an extra column) and one single-file snapshot."""
    raw_zone = Zone(spark, str(tmp_path))
    for row_id in (1, 1, 2):
        raw_zone.append(
            make_dataframe(
                spark, "raw_listings", [listing(row_id, 1, website="a/b 5%", area=None)]
            )
        )
        raw_zone.append(
            make_dataframe(spark, "raw_listings", [listing(row_id, 2)]).withColumn(
                "suites", F.lit(0.5)
            )
        )
    raw_zone.append(make_dataframe(spark, "raw_listings", [listing(9, 3)]))
    return raw_zone


def list_data_files(zone: Zone) -> set[Path]:
    return set(Path(zone.root).rglob("*.parquet"))


def test_rewrites_only_fragmented_snapshots_and_preserves_their_schemas(spark, zone):
    rows_before = collect_tuples(zone.read())
    files_before = list_data_files(zone)
    assert compact_zone(zone) == {Snapshot("a/b 5%", day(1)), Snapshot("site0", day(2))}

    files_after = list_data_files(zone)
    assert collect_tuples(zone.read()) == rows_before
    assert len(files_after) == 3 and len(files_after & files_before) == 1
    assert "suites" not in read_snapshot(spark, zone.root, "a/b 5%", day(1)).columns
    main(["compact", "--zone", zone.root])
    assert list_data_files(zone) == files_after


def test_recovers_all_rows_when_interrupted_after_deleting_snapshots(
    spark, zone, monkeypatch
):
    def clear_and_interrupt(table, _df, snapshots, **_):
        table.clear(set(snapshots))
        raise InterruptedError

    rows_before = collect_tuples(zone.read())
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(PartitionedTable, "replace", clear_and_interrupt)
        compact_zone(zone)
    with pytest.raises(RuntimeError, match="was stopped"):
        zone.append(make_dataframe(spark, "raw_listings", [listing(7)]))

    compact_zone(zone)
    assert collect_tuples(zone.read()) == rows_before
    assert (
        collect_tuples(get_file_stats(zone), "files") == [(1,)] * 3
        and not zone.unfinished_compactions()
    )


def test_compacts_large_snapshot_into_multiple_files(spark, tmp_path):
    zone = Zone(spark, str(tmp_path))
    df = spark.range(0, 30_000, 1, 12).select(F.xxhash64("id").alias("value"))
    zone.append(
        df.withColumns({"website": F.lit("site0"), "run_date": F.lit(day(1))}),
        rebalance=False,
    )
    assert compact_zone(zone, file_bytes=100_000)
    assert len(list_data_files(zone)) in (2, 3) and collect_tuples(
        zone.read(), "value"
    ) == collect_tuples(df)
    assert not compact_zone(zone, file_bytes=100_000)


def test_skips_snapshot_with_subpartitions(spark, tmp_path):
    df = make_dataframe(spark, "raw_listings", [listing(1), listing(2)]).withColumn(
        "bucket", F.col("row_id")
    )
    PartitionedTable(
        spark, str(tmp_path), df.schema, ["website", "run_date", "bucket"]
    ).append(df)
    assert not compact_zone(Zone(spark, str(tmp_path)))


def test_staging_and_merging_take_two_scans_and_one_shuffle(spark, tmp_path):
    zone = Zone(spark, str(tmp_path))
    df = spark.range(0, 10_000, 1, 4).withColumns(
        {"website": F.lit("site0"), "run_date": F.lit(day(1))}
    )
    zone.append(df, rebalance=False)
    with counted_rows(spark) as counts:
        compact_zone(zone)
    # Round down because file listing adds a few records to the metrics.
    assert (counts["read"] // 10_000, counts["shuffled"] // 10_000) == (2, 1)


def test_preserves_nulls_blanks_and_duplicates_in_each_snapshot(spark, tmp_path):
    zone = Zone(spark, str(tmp_path))
    rows = [
        *[listing(1, address=" padded ", neighborhood="")] * 2,
        listing(2, website=""),
        listing(3, website=None),
        listing(4, website="007", price=float("inf")),
        {"website": "site0", "run_date": day(2)},
    ]
    for _ in range(2):
        zone.append(make_dataframe(spark, "raw_listings", rows))
    rows_before = collect_tuples(zone.read())
    assert len(compact_zone(zone)) == 4
    assert collect_tuples(zone.read()) == rows_before and len(rows_before) == 12
    assert collect_tuples(get_file_stats(zone), "files") == [(1,)] * 4


def test_merges_empty_files_into_one_and_preserves_schema(spark, tmp_path):
    partition_dir = tmp_path / f"website=site0/run_date={day(1)}"
    for _ in range(2):
        spark.range(0).write.parquet(str(partition_dir), "append")
    zone = Zone(spark, str(tmp_path))
    assert compact_zone(zone) == {Snapshot("site0", day(1))}
    assert len(list_data_files(zone)) == 1 and zone.read().select("id").isEmpty()


def test_resumes_interrupted_compaction_from_partitioned_staging_copy(spark, tmp_path):
    df = make_dataframe(
        spark, "raw_listings", [listing(1), listing(1), listing(2, website="")]
    )
    staging_dir = tmp_path / COMPACTIONS / "copy-0"
    write_zone(df, f"{staging_dir}/rows")
    file_counts = [[website, str(day(1)), 1] for website in ("site0", "")]
    (staging_dir / PLAN).write_text(
        json.dumps({"schema": df.schema.jsonValue(), "files": file_counts})
    )

    zone = Zone(spark, str(tmp_path), df.schema)
    assert len(compact_zone(zone)) == 2
    assert (
        collect_tuples(zone.read()) == collect_tuples(df)
        and not zone.unfinished_compactions()
    )


def test_session_keeps_its_config_and_stays_serializable(spark, zone):
    conf_before = spark.conf.getAll
    compact_zone(zone)
    assert spark.conf.getAll == conf_before
    # A fitted model's session is serialized into its tasks, so compaction must leave the session serializable.
    train_df = spark.range(2).select(
        F.col("id").alias("label"), array_to_vector(F.array("id")).alias("features")
    )
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 2
    )
