"""Run the jobs from a shell or a scheduler. Input tables are read from `<data>/<table>.parquet`."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from itertools import product

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rentlake.plans.backfill import Backfill
from rentlake.plans.compaction import DEFAULT_FILE_BYTES, compact_zone
from rentlake.plans.daily import ZoneRoots, run_daily
from rentlake.plans.dated_promotion import promote_dated
from rentlake.plans.imports import import_snapshot_files
from rentlake.plans.promotion import CLEANING_TRANSFORMS, promote
from rentlake.queries.catalog import QUERIES
from rentlake.queries.inputs import load_spec
from rentlake.schemas import LISTING_COLUMNS, SNAPSHOT_KEYS
from rentlake.session import build_session
from rentlake.sources.dated import export_dated
from rentlake.sources.exports import export_csv, export_parquet
from rentlake.sources.folders import exists
from rentlake.sources.parquet_archive import scan_archive
from rentlake.sources.tables import read_table
from rentlake.sources.zones import Snapshot, Zone, collect_snapshots
from rentlake.streaming.captures import (
    CaptureHealthJob,
    CrawlProgressJob,
    ListingExtractionJob,
)
from rentlake.streaming.cards import CardRoutingJob, CrawlSessionsJob
from rentlake.streaming.listings import NewOffersJob, PriceCutsJob, PromotionJob

_PAGE_STREAMS = {
    "extract-listings": ListingExtractionJob,
    "crawl-progress": CrawlProgressJob,
}
_OTHER_STREAMS = {
    "capture-health": CaptureHealthJob,
    "parse-cards": CardRoutingJob,
    "crawl-sessions": CrawlSessionsJob,
    "promote": PromotionJob,
    "new-offers": NewOffersJob,
    "price-cuts": PriceCutsJob,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    return options.run(build_session(), options) or 0


def _run_daily(spark: SparkSession, options: Namespace) -> int:
    """Extract and promote the given websites and days. Exits with 1 unless all of them were published."""
    data_dir = options.data
    has_changes = exists(spark, f"{data_dir}/selector_changes.parquet")
    report = run_daily(
        read_table(spark, data_dir, "page_captures"),
        read_table(spark, data_dir, "searches"),
        ZoneRoots(options.raw, options.processed, options.rejects),
        options.websites,
        options.days,
        load_spec(spark, data_dir),
        read_table(spark, data_dir, "selector_changes") if has_changes else None,
    )
    requested = _get_requested_snapshots(options)
    report.orderBy(SNAPSHOT_KEYS).show(len(requested), truncate=False)
    missing = requested - collect_snapshots(report)
    for website, day in sorted(missing):
        print(f"There are no captures of {website} on {day}.")
    return (
        1 if missing or not report.filter(F.col("outcome") == "failed").isEmpty() else 0
    )


def _promote(spark: SparkSession, options: Namespace) -> None:
    """Copy snapshots from the raw zone to the processed zone."""
    transforms = CLEANING_TRANSFORMS if options.clean else ()
    promoted_dfs = promote(
        Zone(spark, options.raw),
        _get_requested_snapshots(options),
        options.processed,
        transforms,
    )
    print(f"Promoted {sum(df.count() for df in promoted_dfs)} rows.")


def _promote_dated(spark: SparkSession, options: Namespace) -> int:
    """Copy `<site>/<day>/<site>-<day>.parquet` files unchanged from raw to processed. Exits with 1 if any fails."""
    outcomes = promote_dated(
        spark, options.raw, options.processed, _get_requested_snapshots(options)
    )
    outcomes.orderBy("file_path").show(
        len(_get_requested_snapshots(options)), truncate=False
    )
    return (
        0
        if outcomes.filter(~F.col("outcome").isin("promoted", "empty")).isEmpty()
        else 1
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files of a zone's snapshots in place, or resume an interrupted compaction."""
    print(
        f"Compacted {len(compact_zone(Zone(spark, options.zone), options.file_bytes))} snapshots."
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Promote a date range, resuming from where a previous run stopped."""
    backfill = Backfill(
        spark,
        options.raw,
        options.processed,
        options.ledger,
        options.first_day,
        options.last_day,
    )
    print(f"Both zones agree on {backfill.run().count()} snapshots.")


def _import_files(spark: SparkSession, options: Namespace) -> None:
    """Load a folder of dated files, `<site>/<day>/<site>-<day>.parquet`, into a zone with fixed column types."""
    zone = import_snapshot_files(
        scan_archive(spark, options.archive), options.zone, options.quarantine
    )
    print(f"The zone holds {len(zone.snapshots())} snapshots.")


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the listing columns of snapshots, either combined as CSV or Parquet, or each to its dated path."""
    zone = Zone(spark, options.zone)
    snapshots = _get_requested_snapshots(options)
    if options.format == "dated":
        export_dated(zone, snapshots, options.output)
    else:
        export = export_csv if options.format == "csv" else export_parquet
        export(zone.read(snapshots).select(LISTING_COLUMNS), options.output)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    if options.job in _OTHER_STREAMS:
        job = _OTHER_STREAMS[options.job](spark, options.inbox, options.root)
    elif options.data:
        searches = read_table(spark, options.data, "searches")
        spec = load_spec(spark, options.data)
        job = _PAGE_STREAMS[options.job](
            spark, options.inbox, options.root, searches, spec
        )
    else:
        raise SystemExit(f"{options.job} needs --data for its searches and selectors.")
    if options.every:
        job.start(options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query, and show its first rows or write the full result."""
    result = QUERIES[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _get_requested_snapshots(options: Namespace) -> set[Snapshot]:
    return {Snapshot(*key) for key in product(options.websites, options.days)}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rentlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *folders: str) -> ArgumentParser:
        command_parser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for folder in folders:
            command_parser.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return command_parser

    daily = add_command("daily", _run_daily, "data", "raw", "processed")
    daily.add_argument(
        "--rejects", metavar="FOLDER", help="a zone for the cards that are dropped"
    )
    promotion = add_command("promote", _promote, "raw", "processed")
    promotion.add_argument(
        "--clean", action="store_true", help="trim texts and drop empty rows"
    )
    export = add_command("export", _export, "zone", "output")
    export.add_argument("--format", choices=["csv", "parquet", "dated"], default="csv")
    for subparser in (
        daily,
        promotion,
        export,
        add_command("promote-dated", _promote_dated, "raw", "processed"),
    ):
        subparser.add_argument("--websites", nargs="+", required=True)
        subparser.add_argument(
            "--days", nargs="+", required=True, type=date.fromisoformat
        )

    backfill = add_command("backfill", _backfill, "raw", "processed", "ledger")
    backfill.add_argument("--first-day", required=True, type=date.fromisoformat)
    backfill.add_argument("--last-day", required=True, type=date.fromisoformat)

    add_command("import-files", _import_files, "archive", "zone", "quarantine")
    add_command("compact", _compact, "zone").add_argument(
        "--file-bytes", type=int, default=DEFAULT_FILE_BYTES
    )

    stream = add_command("stream", _run_stream, "inbox", "root")
    stream.add_argument("job", choices=[*_PAGE_STREAMS, *_OTHER_STREAMS])
    stream.add_argument(
        "--data",
        metavar="FOLDER",
        help="searches and selectors, for the jobs that read HTML",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, as in '1 minute', instead of catching up",
    )

    query = add_command("query", _run_query, "data")
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    query.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the result as Parquet"
    )
    return parser
