from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rentlake.cli import main
from rentlake.plans.backfill import Backfill, ZoneMismatchError
from rentlake.plans.promotion import CLEANING_TRANSFORMS, promote_snapshots
from rentlake.plans.reruns import apply_reruns
from rentlake.plans.serving import read_latest_snapshots
from rentlake.plans.validation import validate_listings
from rentlake.schemas import LISTING_COLUMNS
from rentlake.session import session_settings
from rentlake.sources.dated import export_dated, read_dated
from rentlake.sources.zones import (
    MissingSnapshotError,
    SchemaConflictError,
    Snapshot,
    Zone,
    read_snapshot,
    write_zone,
)
from tests.builders import day, make_dataframe, listing
from tests.support import collect_tuples


def listings(spark, *rows: dict):
    return make_dataframe(spark, "raw_listings", rows)


def list_data_files(root: str, day_number: int) -> set[Path]:
    return set(Path(root).glob(f"*/run_date={day(day_number)}/*.parquet"))


@pytest.fixture
def raw(spark, tmp_path) -> Zone:
    df = listings(
        spark,
        listing(1, 1),
        listing(2, 2),
        listing(3, 2),
        listing(4, 3),
        listing(5, 1, website=""),
    )
    return write_zone(df, f"{tmp_path}/raw")


def test_replace_overwrites_only_target_snapshots(spark, raw):
    original_files = list_data_files(raw.root, 1)
    raw.replace(
        listings(spark, listing(6, 2)),
        [Snapshot("site0", day(3)), Snapshot("site0", day(4))],
    )

    assert collect_tuples(raw.read(), "row_id", "website") == [
        (1, "site0"),
        (5, ""),
        (6, "site0"),
    ]
    assert list_data_files(raw.root, 1) == original_files
    for day_number in (3, 4):
        assert dict(
            read_snapshot(spark, raw.root, "site0", day(day_number)).dtypes
        ) == dict(raw.read().dtypes)


def test_truncating_snapshots_uses_constant_job_count(spark, tmp_path):
    def count_truncate_jobs(num_snapshots: int) -> int:
        df = listings(
            spark,
            *(listing(day_number, day_number) for day_number in range(num_snapshots)),
        )
        zone = write_zone(df, f"{tmp_path}/{num_snapshots}")
        spark.sparkContext.setJobGroup(zone.root, "emptying")
        zone.replace(df.limit(0), zone.snapshots())
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert [pq.read_table(path).shape for path in Path(zone.root).glob("*/*")] == [
            (0, 12)
        ] * num_snapshots
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(zone.root))

    assert count_truncate_jobs(35) == count_truncate_jobs(70) < 10


@pytest.mark.parametrize(
    "command",
    [
        "promote --websites site0 --days 2024-01-01 2024-01-02 2024-01-03",
        "backfill --ledger {}/ledger --first-day 2024-01-01 --last-day 2024-01-03",
    ],
)
def test_promotion_preserves_per_snapshot_schema(spark, raw, tmp_path, command):
    raw.replace(listings(spark, listing(1, 1)).withColumn("suites", F.lit(2)))
    raw.replace(listings(spark, listing(2, 2)).withColumn("area", F.lit(45.5)))
    main(
        [
            *command.format(tmp_path).split(),
            "--raw",
            raw.root,
            "--processed",
            f"{tmp_path}/processed",
        ]
    )

    for day_number in (1, 2, 3):
        raw_df, processed_df = (
            read_snapshot(spark, root, "site0", day(day_number))
            for root in (raw.root, f"{tmp_path}/processed")
        )
        assert (processed_df.dtypes, collect_tuples(processed_df)) == (
            raw_df.dtypes,
            collect_tuples(raw_df),
        )
    merged_df = Zone(spark, f"{tmp_path}/processed").read().filter("website = 'site0'")
    assert collect_tuples(merged_df, "row_id", "area", "suites") == [
        (1, 70, 2),
        (2, 45.5, None),
        (4, 70, None),
    ]


def test_read_raises_on_incompatible_column_types(spark, raw):
    raw.replace(listings(spark, listing(1, 1)).withColumn("area", F.lit("large")))
    with pytest.raises(SchemaConflictError, match="area is a number or string"):
        Zone(spark, raw.root).read()


def test_large_snapshot_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(0, 60_000, 1, 6).withColumns(
        {"website": F.lit("site0"), "run_date": F.lit(day(1))}
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20kb"}
    ):
        zone = write_zone(df, str(tmp_path))
    assert len(list_data_files(zone.root, 1)) > 1
    assert zone.read().count() == 60_000


def test_promotion_fails_before_writing_if_snapshot_is_missing(spark, raw, tmp_path):
    with pytest.raises(MissingSnapshotError, match="2024-01-09"):
        promote_snapshots(
            spark,
            raw.root,
            f"{tmp_path}/processed",
            [Snapshot("site0", day(day_number)) for day_number in (1, 9)],
        )
    assert not (tmp_path / "processed").exists()


def test_cleaning_is_idempotent_and_can_empty_snapshot(spark, tmp_path):
    padded_row = listing(1, 1, address=" a  b\xa0", neighborhood=" ")
    null_row = listing(2, 2, **dict.fromkeys(LISTING_COLUMNS))
    snapshots = write_zone(
        listings(spark, padded_row, null_row), f"{tmp_path}/raw"
    ).snapshots()
    promote_snapshots(spark, f"{tmp_path}/raw", f"{tmp_path}/once", snapshots)
    cleaned_df = promote_snapshots(
        spark, f"{tmp_path}/raw", f"{tmp_path}/once", snapshots, CLEANING_TRANSFORMS
    )
    recleaned_df = promote_snapshots(
        spark, f"{tmp_path}/once", f"{tmp_path}/twice", snapshots, CLEANING_TRANSFORMS
    )

    assert collect_tuples(cleaned_df, "row_id", "address", "neighborhood") == [
        (1, "a  b", None)
    ]
    assert collect_tuples(recleaned_df) == collect_tuples(cleaned_df)


def test_serving_reads_only_latest_snapshots(spark, raw, tmp_path):
    latest_df = read_latest_snapshots(raw)
    assert collect_tuples(latest_df, "row_id", "days_behind") == [(4, 0), (5, 2)]
    assert len(latest_df.inputFiles()) == 2
    with pytest.raises(MissingSnapshotError):
        read_latest_snapshots(Zone(spark, f"{tmp_path}/nowhere"))


def test_snapshots_round_trip_through_dated_paths(spark, raw, tmp_path):
    exported = Snapshot("site0", day(2))
    unexported = Snapshot("site0", day(1))
    root = f"{tmp_path}/dated"
    export_dated(raw, [exported, exported], root)

    assert (tmp_path / "dated/site0/2024-01-02/site0-2024-01-02.parquet").exists()
    assert collect_tuples(read_dated(spark, root, exported)) == collect_tuples(
        raw.read([exported]), *LISTING_COLUMNS
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_dated(spark, root, unexported)
    with pytest.raises(ValueError, match="name of a folder"):
        read_dated(spark, root, Snapshot("..", day(1)))


def test_reruns_are_idempotent_and_overwrite_only_affected_snapshots(spark, tmp_path):
    original_df = listings(
        spark, listing(0, 1), listing(0, 2), listing(0, 3)
    ).withColumnRenamed("row_id", "rerun_id")
    zone = write_zone(original_df, str(tmp_path))
    original_files = list_data_files(zone.root, 1)
    outcomes = {1: "failed", 2: "ok", 3: "ok"}
    reruns_df = make_dataframe(
        spark,
        "reruns",
        [
            listing(0, day_number, rerun_id=day_number, outcome=outcome)
            for day_number, outcome in outcomes.items()
        ],
    )
    rerun_listings_df = make_dataframe(
        spark,
        "rerun_listings",
        [listing(0, rerun_id=rerun_id) for rerun_id in (1, 2, 2)],
    )
    for _ in range(2):
        apply_reruns(zone, reruns_df, rerun_listings_df)
        assert collect_tuples(zone.read(), "run_date", "rerun_id") == [
            (day(1), 0),
            (day(2), 2),
            (day(2), 2),
        ]
    assert list_data_files(zone.root, 1) == original_files


def test_validation_quarantines_invalid_rows_and_rerun_clears_them(spark, tmp_path):
    processed_path = f"{tmp_path}/processed"
    quarantine_path = f"{tmp_path}/quarantine"
    invalid_df = validate_listings(
        listings(spark, listing(1), listing(2, price=0.0, area=0)),
        processed_path,
        quarantine_path,
    )
    assert collect_tuples(invalid_df, "row_id", "reasons") == [
        (2, "bad_price,bad_area")
    ]
    assert collect_tuples(Zone(spark, processed_path).read(), "row_id") == [(1,)]

    assert validate_listings(
        listings(spark, listing(1), listing(2)), processed_path, quarantine_path
    ).isEmpty()
    assert Zone(spark, processed_path).read().count() == 2


def test_validation_preserves_quarantined_rows_from_other_dates(spark, tmp_path):
    for day_number in (1, 2):
        df = listings(
            spark,
            listing(day_number, day_number),
            listing(10 + day_number, day_number, price=0.0),
        )
        assert collect_tuples(
            validate_listings(df, f"{tmp_path}/good", f"{tmp_path}/bad"), "row_id"
        ) == [(10 + day_number,)]
    assert collect_tuples(Zone(spark, f"{tmp_path}/bad").read(), "row_id") == [
        (11,),
        (12,),
    ]


def test_validation_raises_on_schema_mismatch(spark, tmp_path):
    drifted_df = (
        listings(spark, listing(1)).withColumn("area", F.lit(70.0)).drop("garage")
    )
    with pytest.raises(
        ValueError,
        match="area should be bigint but is double; garage should be bigint but is absent",
    ):
        validate_listings(drifted_df, f"{tmp_path}/processed", f"{tmp_path}/quarantine")


def test_backfill_resumes_and_overwrites_partial_writes(spark, raw, tmp_path):
    processed_path = f"{tmp_path}/processed"

    def make_backfill() -> Backfill:
        return Backfill(
            spark,
            raw.root,
            processed_path,
            f"{tmp_path}/ledger",
            day(1),
            day(2),
            snapshots_per_step=2,
        )

    make_backfill().step()
    completed_files = list_data_files(processed_path, 1)
    write_zone(listings(spark, listing(2, 2)), processed_path)

    comparison_df = make_backfill().run()

    assert collect_tuples(comparison_df, "run_date", "processed_rows") == [
        (day(1), 1),
        (day(1), 1),
        (day(2), 2),
    ]
    assert list_data_files(processed_path, 1) == completed_files
    write_zone(listings(spark, listing(2, 2)), processed_path)
    with pytest.raises(ZoneMismatchError):
        make_backfill().run()
