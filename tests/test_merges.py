"""Test that incremental loads are idempotent and independent of batch order."""

import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rentlake.linkage.register import HomeRegistry
from rentlake.operators.batches import arrival_batches, day_batches
from rentlake.plans.imports import import_csv_exports, import_snapshot_files
from rentlake.plans.offer_table import get_current_offers, upsert_offers
from rentlake.plans.page_store import PageStore
from rentlake.plans.serving import read_latest_snapshots
from rentlake.sources import partitioned, versioned
from rentlake.sources.parquet_archive import scan_archive
from rentlake.sources.tables import read_table
from rentlake.sources.versioned import VersionedTable
from tests.builders import make_capture, day, make_dataframe, listing, parquet_bytes
from tests.support import assert_same_rows, run_duckdb_query, read_rows, collect_tuples


def make_overlapping_batches(spark, data_dir: str, table_name: str) -> list:
    rows = read_rows(data_dir, table_name)
    Random(1).shuffle(rows)
    return [make_dataframe(spark, table_name, rows[start::3]) for start in (0, 1, 2, 0)]


def test_upsert_offers_handles_unordered_and_replayed_batches(spark, odd_dir, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for batch in make_overlapping_batches(spark, odd_dir, "raw_listings"):
        upsert_offers(table, batch)
    assert_same_rows(
        get_current_offers(table), run_duckdb_query(odd_dir, "upsert_current_offers")
    )


def list_data_files(directory) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_page_store_rewrites_only_partitions_with_superseded_captures(spark, tmp_path):
    store = PageStore(spark, str(tmp_path))
    initial_captures = [make_capture(5, "a"), make_capture(6, "b", on=2)]

    def merge_and_list_files(*captures: dict) -> set[Path]:
        store.merge(make_dataframe(spark, "page_captures", captures))
        return list_data_files(store.pages.root)

    initial_files = merge_and_list_files(*initial_captures)
    assert (
        merge_and_list_files(
            *initial_captures, make_capture(1, "older"), make_capture(7, None)
        )
        == initial_files
    )
    assert merge_and_list_files(make_capture(8, "c", page_no=2)) > initial_files
    assert [
        file.parent.name
        for file in initial_files - merge_and_list_files(make_capture(9, "d", on=2))
    ] == ["run_date=2024-01-02"]
    assert collect_tuples(store.pages.read(), "html") == [("a",), ("c",), ("d",)]


@pytest.mark.parametrize("limits", ["spark", "tight_limits"])
def test_page_store_shuffles_html_once_and_never_aggregates_it(
    spark, odd_dir, tmp_path, request, monkeypatch, limits
):
    request.getfixturevalue(limits)
    plans = []

    def explain_and_write(df, *args, write=partitioned.write_partitions, **kwargs):
        with redirect_stdout(StringIO()) as plan:
            df.explain("formatted")
        plans.append(plan.getvalue())
        write(df, *args, **kwargs)

    monkeypatch.setattr(partitioned, "write_partitions", explain_and_write)
    store = PageStore(spark, str(tmp_path))
    for batch in make_overlapping_batches(spark, odd_dir, "page_captures"):
        store.merge(batch)
    assert_same_rows(store.inventory(), run_duckdb_query(odd_dir, "compact_captures"))
    html_nodes_per_plan = [
        re.findall(r"\) (Exchange|\w*Aggregate)\nInput .*\bhtml#", plan)
        for plan in plans
    ]
    assert ["Exchange"] in html_nodes_per_plan and all(
        nodes in ([], ["Exchange"]) for nodes in html_nodes_per_plan
    )


@pytest.mark.parametrize(
    "merge", [upsert_offers, lambda table, df: HomeRegistry(table).update(df)]
)
def test_single_offer_batch_writes_one_bucket_and_removes_stale_files(
    spark, tmp_path, merge
):
    table = VersionedTable(spark, str(tmp_path))
    merge(
        table,
        make_dataframe(
            spark,
            "raw_listings",
            [listing(n, address=f"Rua A, {n + 1}") for n in range(40)],
        ),
    )
    initial_files = list_data_files(tmp_path)
    merge(table, make_dataframe(spark, "raw_listings", [listing(50, 2)]))
    assert len(initial_files) > 8 and list_data_files(tmp_path) > initial_files
    merge(table, make_dataframe(spark, "raw_listings", [listing(51, 3)]))
    assert (
        len(list_data_files(tmp_path)) == len(initial_files) + 1
        and len(initial_files - list_data_files(tmp_path)) == 1
    )
    assert collect_tuples(table.read(), "last_seen") == [(day(1),)] * 39 + [(day(3),)]


def test_failed_commit_leaves_previous_version_readable(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path), buckets=2)

    def commit(df) -> None:
        table.commit(df.select("*", table.bucket_of("id")), [0, 1])

    commit(spark.range(2))
    with pytest.raises((Py4JJavaError, PySparkException)):
        commit(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    with monkeypatch.context() as patch:
        patch.setattr(versioned, "publish_small_file", lambda *_: None)
        commit(spark.range(9))
    assert table.read().count() == 2
    commit(spark.range(1))
    assert (table.version(), table.read().count()) == (2, 1)


def test_import_handles_empty_files_and_type_mismatches_and_preserves_quarantine(
    spark, tmp_path
):
    def run_import(files: dict[int, bytes]):
        rows = [
            {
                "file_path": f"r/s/{day(day_no)}/s-{day(day_no)}.parquet",
                "file_bytes": files[day_no],
            }
            for day_no in files
        ]
        return import_snapshot_files(
            make_dataframe(spark, "snapshot_files", rows),
            f"{tmp_path}/table",
            f"{tmp_path}/refused",
        )

    mismatched_file = parquet_bytes(
        {"area": pa.array([5], pa.timestamp("us")), "bedrooms": [True], "garage": ["2"]}
    )
    # The two corrupt files are synthetic test data.
    assert collect_tuples(
        run_import({1: mismatched_file, 2: b"", 3: b""}).read(),
        "area",
        "bedrooms",
        "garage",
    ) == [(None, None, 2)]
    zone = run_import({2: parquet_bytes({})})
    assert len(zone.snapshots()) == 2 and read_latest_snapshots(zone).isEmpty()
    quarantine = spark.read.parquet(f"{tmp_path}/refused")
    assert collect_tuples(quarantine) == [
        ("r/s/2024-01-03/s-2024-01-03.parquet", "unreadable")
    ]


def test_reimporting_directory_adds_only_new_files(spark, tmp_path):
    def write_archive_file(path: str, content: bytes) -> None:
        file = tmp_path / "archive" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)

    def run_import() -> list[tuple]:
        files = scan_archive(spark, f"{tmp_path}/archive")
        return collect_tuples(
            import_snapshot_files(
                files, f"{tmp_path}/table", f"{tmp_path}/refused"
            ).read(),
            "garage",
        )

    write_archive_file(
        "one/s/2024-01-01/s-2024-01-01.parquet", parquet_bytes({"garage": [1, 1]})
    )
    # Both invalid files are synthetic test data.
    write_archive_file(
        "one/s/2024-01-01/s-2024-01-01.parquet.tmp", parquet_bytes({"garage": [9]})
    )
    write_archive_file("one/s/2024-01-02/s-2024-01-02.parquet", b"PAR1")
    assert run_import() == [(1,), (1,)]
    write_archive_file(
        "two/s/2024-01-01/s-2024-01-01.parquet", parquet_bytes({"garage": [2.0, None]})
    )
    assert run_import() == [(None,), (1,), (1,), (2,)]
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/refused"), "reason") == [
        ("misnamed",),
        ("unreadable",),
    ]


@pytest.mark.parametrize("root", ["plain", "s\u00e3o 100% a+b%20c"])
def test_zero_byte_file_is_quarantined_until_rewritten(spark, tmp_path, root):
    valid_path, failed_path = (
        tmp_path / "archive" / root / f"s/2024-01-0{day_no}/s-2024-01-0{day_no}.parquet"
        for day_no in (1, 2)
    )

    def write_and_import(file, content: bytes) -> tuple[int, list[tuple]]:
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
        files = scan_archive(spark, f"{tmp_path}/archive")
        zone = import_snapshot_files(files, f"{tmp_path}/table", f"{tmp_path}/refused")
        return zone.read().count(), collect_tuples(
            spark.read.parquet(f"{tmp_path}/refused")
        )

    assert write_and_import(valid_path, parquet_bytes({"garage": [1]})) == (1, [])
    # Simulate a failed write.
    assert write_and_import(failed_path, b"") == (
        1,
        [(f"file:{failed_path}", "unreadable")],
    )
    assert write_and_import(failed_path, parquet_bytes({"garage": [2]})) == (2, [])


def test_malformed_csv_quoting_does_not_affect_other_files(spark, tmp_path):
    # The unclosed quote is synthetic test data.
    csv_by_path = {
        "broken": 'header\n1,2,"a,b,3,4,5,6\n1,2',
        "sound": "header\n1,2,a,b,3,4,5,6",
    }
    files = make_dataframe(
        spark,
        "csv_exports",
        [{"file_path": path, "csv_text": text} for path, text in csv_by_path.items()],
    )
    listings, quarantine = import_csv_exports(
        files, f"{tmp_path}/table", f"{tmp_path}/refused"
    )
    assert collect_tuples(listings, "file_path", "garage") == [("sound", 6)]
    assert set(collect_tuples(quarantine, "file_path")) == {("broken",)}


@pytest.mark.parametrize("cut", [arrival_batches, day_batches])
def test_batches_contain_each_row_exactly_once(spark, odd_dir, cut):
    first, second, third = cut(read_table(spark, odd_dir, "raw_listings"), 3)
    assert not any(batch.isEmpty() for batch in (first, second, third))
    assert_same_rows(
        first.union(second).union(third), read_rows(odd_dir, "raw_listings")
    )
