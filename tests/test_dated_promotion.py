from pathlib import Path

import pytest

from rentlake.cli import main
from rentlake.plans.dated_promotion import promote_dated, promote_dated_files
from rentlake.schemas import LISTING_COLUMNS
from rentlake.sources.dated import dated_path, read_dated
from rentlake.sources.zones import MissingSnapshotError, Snapshot
from tests.builders import day, parquet_bytes
from tests.support import collect_tuples

SCHEMA_DRIFT_PARQUET = parquet_bytes({"suites": [1, None], "area": [45.5, 45.5]})


def make_snapshots(*days: int) -> list[Snapshot]:
    return [Snapshot("s 1%", day(day_number)) for day_number in days]


def write_snapshot_file(root: Path, day_number: int, content: bytes) -> Path:
    path = Path(dated_path(str(root), *make_snapshots(day_number)))
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return path


def test_valid_and_empty_files_overwrite_targets_but_corrupt_files_do_not(
    spark, tmp_path
):
    raw = tmp_path / "raw"
    processed = tmp_path / "processed"
    # The truncated file is synthetic test data.
    for day_number, content in {
        1: SCHEMA_DRIFT_PARQUET,
        2: parquet_bytes({}),
        3: SCHEMA_DRIFT_PARQUET[:-9],
        4: SCHEMA_DRIFT_PARQUET,
    }.items():
        write_snapshot_file(raw, day_number, content)
    targets = {
        day_number: write_snapshot_file(processed, day_number, b"earlier")
        for day_number in (1, 2, 3, 4)
    }

    outcomes = promote_dated(spark, str(raw), str(processed), make_snapshots(1, 2, 3))

    assert [outcome for _, outcome in collect_tuples(outcomes)] == [
        "promoted",
        "empty",
        "unreadable",
    ]
    assert [targets[day_number].read_bytes() for day_number in (1, 3, 4)] == [
        SCHEMA_DRIFT_PARQUET,
        b"earlier",
        b"earlier",
    ]
    empty_df = read_dated(spark, str(processed), *make_snapshots(2))
    assert empty_df.columns == LISTING_COLUMNS and empty_df.isEmpty()


def test_missing_file_fails_job_before_writing(spark, tmp_path):
    write_snapshot_file(tmp_path / "raw", 1, SCHEMA_DRIFT_PARQUET)
    with pytest.raises(MissingSnapshotError, match="2024-01-02"):
        promote_dated(
            spark, f"{tmp_path}/raw", f"{tmp_path}/processed", make_snapshots(1, 2)
        )
    assert not (tmp_path / "processed").exists()


def test_paths_outside_layout_or_root_are_reported_as_misnamed(spark, tmp_path):
    outside_path = write_snapshot_file(tmp_path, 1, SCHEMA_DRIFT_PARQUET).relative_to(
        tmp_path
    )
    files = spark.createDataFrame(
        [(f"../{outside_path}",), (f"a/{outside_path}.tmp",)], "file_path string"
    )
    assert (
        collect_tuples(
            promote_dated_files(files, f"{tmp_path}/raw", f"{tmp_path}/to"), "outcome"
        )
        == [("misnamed",)] * 2
    )


def test_source_and_target_paths_can_be_directories(spark, tmp_path):
    raw = f"{tmp_path}/raw"
    processed = f"{tmp_path}/processed"
    spark.range(3).write.parquet(dated_path(raw, *make_snapshots(1)))
    spark.range(3).write.parquet(dated_path(processed, *make_snapshots(2)))
    write_snapshot_file(Path(raw), 2, SCHEMA_DRIFT_PARQUET)
    day_args = ["--days", "2024-01-01", "2024-01-02"]
    assert (
        main(
            [
                "promote-dated",
                "--raw",
                raw,
                "--processed",
                processed,
                "--websites",
                "s 1%",
                *day_args,
            ]
        )
        == 0
    )
    for snapshot in make_snapshots(1, 2):
        assert collect_tuples(read_dated(spark, processed, snapshot)) == collect_tuples(
            read_dated(spark, raw, snapshot)
        )
