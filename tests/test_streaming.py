"""Test streaming job output between micro-batches and recovery after a restart."""

from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rentlake.sources.day_tables import DayTable
from rentlake.sources.partitioned import PartitionedTable
from rentlake.sources.update_log import UpdateLog
from rentlake.sources.zones import Zone
from rentlake.streaming.captures import (
    CaptureHealthJob,
    CrawlProgressJob,
    ListingExtractionJob,
)
from rentlake.streaming.cards import CardRoutingJob, CrawlSessionsJob
from rentlake.streaming.job import StreamJob
from rentlake.streaming.listings import NewOffersJob, PriceCutsJob, PromotionJob
from tests.builders import (
    make_arrow_table,
    make_capture,
    card_html,
    day,
    make_dataframe,
    listing,
    make_timestamp,
    make_single_search,
    page_html,
    reading,
)
from tests.support import collect_tuples


@pytest.fixture
def place(spark, tmp_path) -> tuple:
    """Return the leading constructor arguments of every job: Spark session, input directory and job root."""
    (tmp_path / "inbox").mkdir()
    return spark, f"{tmp_path}/inbox", f"{tmp_path}/job"


def deliver(job: StreamJob, *rows: dict) -> None:
    pq.write_table(
        make_arrow_table(job.table, rows), Path(job.inbox) / f"{uuid4().hex}.parquet"
    )


def run_job(job: StreamJob, *rows: dict):
    deliver(job, *rows)
    job.catch_up()
    return job.result()


def run_job_with_crash(job: StreamJob, sink_class: type, method_name: str, *rows: dict):
    """Like `run_job`, but crash between the sink write and the batch commit, then restart the job."""
    original_write = getattr(sink_class, method_name)

    def write_and_raise(*args):
        original_write(*args)
        raise RuntimeError("stopped on purpose")

    deliver(job, *rows)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(sink_class, method_name, write_and_raise)
        job.catch_up()
    job.catch_up()
    return job.result()


def make_page_with_prices(result_count: int | None, *prices: int) -> str:
    return page_html(
        result_count, *(card_html(price=f"R$ {price}") for price in prices)
    )


def test_extracted_listings_reflect_latest_captures(spark, place):
    job = ListingExtractionJob(*place, make_single_search(spark))
    assert run_job(
        job, make_capture(2, make_page_with_prices(21, 200, 201), page_no=2)
    ).isEmpty()

    extracted_df = run_job_with_crash(
        job,
        PartitionedTable,
        "replace",
        make_capture(3, make_page_with_prices(21, 100)),
    )
    assert collect_tuples(extracted_df, "price") == [(100,), (200,), (201,)]

    updated_df = run_job(
        job,
        make_capture(4, make_page_with_prices(21, 202), page_no=2),
        make_capture(1, make_page_with_prices(0)),
    )
    assert collect_tuples(updated_df, "price") == [(100,), (202,)]
    assert run_job(job, make_capture(5, make_page_with_prices(0, 101))).isEmpty()


def test_new_page_touches_only_its_bucket_and_redelivery_is_noop(
    spark, place, monkeypatch
):
    urls = [f"https://site0.example/aluguel-{n}.html" for n in range(6)]
    searches = make_dataframe(
        spark, "searches", [{"website": "site0", "search_url": url} for url in urls]
    )
    job = ListingExtractionJob(*place, searches)
    captures = [
        make_capture(n, make_page_with_prices(21, 10), url=urls[n]) for n in range(6)
    ]

    def list_files() -> set[Path]:
        return set(Path(job.root).glob("[pr]*/website=*/*/*/*.parquet"))

    run_job(job, *captures)
    initial_files = list_files()
    run_job(job, captures[0], make_capture(-1, make_page_with_prices(0), url=urls[1]))
    assert list_files() == initial_files

    partitions_read = set()
    original_read = PartitionedTable.read
    monkeypatch.setattr(
        PartitionedTable,
        "read",
        lambda table, parts: partitions_read.update(parts)
        or original_read(table, parts),
    )
    deliver(job, make_capture(9, make_page_with_prices(21, 20), page_no=2))
    job.catch_up()
    assert (
        len(partitions_read)
        == len({file.parent.name for file in list_files() ^ initial_files})
        == 1
        < len(initial_files) / 2
    )
    assert collect_tuples(Zone(spark, f"{job.root}/raw").read(), "price") == [
        (10,)
    ] * 6 + [(20,)]


def test_crawl_progress_is_published_and_retracted(spark, place):
    job = CrawlProgressJob(*place, make_single_search(spark))
    columns = ("pages_captured", "complete", "first_missing")
    assert collect_tuples(
        run_job(job, make_capture(1, page_html(41)), make_capture(2, "", page_no=3)),
        *columns,
    ) == [(2, False, 2)]
    assert collect_tuples(
        run_job_with_crash(job, UpdateLog, "write", make_capture(3, "", page_no=2)),
        *columns,
    ) == [(3, True, None)]
    assert run_job_with_crash(
        job, PartitionedTable, "append", make_capture(4, page_html(None))
    ).isEmpty()


def test_capture_health_deduplicates_redelivered_captures(place):
    job = CaptureHealthJob(*place)
    run_job(job, make_capture(1, "é"))
    late_capture = make_capture(2, None, stored_at=make_timestamp(3000))
    windows = run_job_with_crash(
        job, UpdateLog, "write", make_capture(1, "é"), late_capture
    )
    assert (
        collect_tuples(windows, "captures", "failed", "delayed", "html_bytes")
        == [(2, 1, 1, 2)] * 3
    )


def test_card_routing_is_exactly_once_after_crash_between_sinks(place):
    job = CardRoutingJob(*place)
    run_job(job, reading(1), reading(2, price_text=None))
    run_job_with_crash(
        job,
        DayTable,
        "append",
        reading(1),
        reading(3),
        reading(3),
        reading(4, price_text="?"),
    )
    assert collect_tuples(job.listings.read(), "card_id") == [(1,), (3,)]
    assert collect_tuples(job.quarantine.read(), "card_id", "reason") == [
        (2, "missing_price"),
        (4, "unparsable_price"),
    ]


def test_late_card_merges_two_sessions(place):
    job = CrawlSessionsJob(*place)
    assert (
        run_job(
            job,
            reading(1, read_at=make_timestamp(1)),
            reading(2, read_at=make_timestamp(11)),
        ).count()
        == 2
    )
    sessions = run_job(
        job,
        reading(3, read_at=make_timestamp(6)),
        reading(2, read_at=make_timestamp(11)),
    )
    assert collect_tuples(sessions, "cards") == [(3,)]


def test_late_rows_are_appended_to_their_snapshot_exactly_once(place):
    job = PromotionJob(*place)
    run_job(job, listing(1, 1), listing(2, 9))
    promoted_df = run_job_with_crash(job, Zone, "append", listing(3, 1), listing(1, 1))
    assert collect_tuples(promoted_df, "run_date", "row_id") == [
        (day(1), 1),
        (day(1), 3),
        (day(9), 2),
    ]


@pytest.mark.parametrize(
    ("job_type", "row"), [(CardRoutingJob, reading), (PromotionJob, listing)]
)
def test_work_per_batch_is_constant_and_redeliveries_add_no_state(
    place, monkeypatch, job_type, row
):
    job = job_type(*place, max_batch_bytes=1)
    for batch_id in range(20):
        deliver(job, row(batch_id, 9), row(0, 9))
    deliver(job, row(20, 1))
    with monkeypatch.context() as patch:
        for table_class in (DayTable, PartitionedTable):
            patch.setattr(
                table_class, "read", lambda *_: pytest.fail("A batch read stored rows.")
            )
        (query,) = job.start("0 seconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    batches = [progress for progress in query.recentProgress if progress.numInputRows]
    assert [progress.stateOperators[0].numRowsTotal for progress in batches] == list(
        range(1, 22)
    )
    assert max(progress.numInputRows for progress in batches) == 2
    assert job.result().count() == 21


def test_update_log_reads_from_compacted_snapshot(spark, tmp_path):
    log = UpdateLog(spark, str(tmp_path), ["key"], compact_every=2)
    for batch_id in (0, 1, 2, 2, 3, 4, 5):
        log.write(
            spark.createDataFrame(
                [(batch_id, batch_id), (9, batch_id)], "key int, value int"
            ),
            batch_id,
        )
    assert collect_tuples(log.current()) == [*zip(range(6), range(6)), (9, 5)]
    assert {
        path.split("/")[-2] for path in log.current().inputFiles() if "batch=" in path
    } == {"batch=4", "batch=5"}


def test_offer_is_reemitted_only_for_corrections(place):
    job = NewOffersJob(*place)
    run_job(job, listing(5, 2))
    run_job_with_crash(
        job, UpdateLog, "write", listing(5, 2), listing(6, 3), listing(7, 3, area=None)
    )
    corrected_df = run_job(job, listing(8, 1))
    assert collect_tuples(corrected_df, "row_id", "first_seen") == [
        (7, day(3)),
        (8, day(1)),
    ]
    assert collect_tuples(job.announcements.changes(), "batch", "row_id") == [
        (0, 5),
        (1, 7),
        (2, 8),
    ]


def test_late_rows_update_and_retract_alerts(place):
    job = PriceCutsJob(*place)
    columns = ("run_date", "previous_date", "old_price", "new_price")
    initial_alerts = run_job(
        job, listing(1, 1, price=1000.0), listing(2, 5, price=950.0)
    )
    assert collect_tuples(initial_alerts, *columns) == [(day(5), day(1), 1000, 950)]
    updated_alerts = run_job_with_crash(
        job, UpdateLog, "write", listing(3, 3, price=1200.0)
    )
    assert collect_tuples(updated_alerts, *columns) == [(day(5), day(3), 1200, 950)]
    assert run_job(job, listing(4, 3, price=970.0)).isEmpty()
    assert collect_tuples(job.alerts.changes(), "batch", "withdrawn") == [
        (0, False),
        (1, False),
        (2, True),
    ]


def test_only_new_or_lower_prices_update_offer_state(spark, place):
    job = PriceCutsJob(*place)
    rows = [
        listing(day_no, day_no, price=2.0 ** (20 - day_no))
        for day_no in (1, 2, 4, 5, 6)
    ]
    run_job(job, *rows)
    run_job(job, *rows, listing(7, 1, price=2.0**20), listing(8, 3, price=2.0**17))
    assert spark.read.parquet(f"{job.root}/prices").count() == 6
    assert collect_tuples(job.alerts.changes().filter("batch = 1"), "run_date") == [
        (day(3),),
        (day(4),),
    ]
    assert collect_tuples(job.result(), "run_date", "previous_date") == [
        (day(day_no), day(day_no - 1)) for day_no in range(2, 7)
    ]


def test_running_job_processes_incoming_files(place):
    job = PromotionJob(*place)
    deliver(job, listing(1))
    (query,) = job.start("0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(run_job(job, listing(1), listing(2)), "row_id") == [
        (1,),
        (2,),
    ]
