"""The daily job: validate the captures, extract them into the raw zone, and promote the result."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.plans.extraction import extract, write_extraction
from rentlake.plans.promotion import promote
from rentlake.schemas import SEARCH_KEYS, SNAPSHOT_KEYS
from rentlake.scratch import materialize
from rentlake.sources.zones import collect_snapshots
from rentlake.spec import DEFAULT_SPEC, Spec


@dataclass(frozen=True)
class ZoneRoots:
    """Output paths for the daily job. Rejected cards are written only if `rejects` is set."""

    raw: str
    processed: str
    rejects: str | None = None


def run_daily(
    captures: DataFrame,
    searches: DataFrame,
    roots: ZoneRoots,
    websites: Iterable[str],
    run_dates: Iterable[date],
    spec: Spec = DEFAULT_SPEC,
    selector_changes: DataFrame | None = None,
) -> DataFrame:
    """Publish the given websites and run dates, and return a report row for each snapshot that has captures.

    A snapshot fails if the result count of any attempted search cannot be parsed. Nothing is written for it,
    so a blocked crawl cannot overwrite good data, and other snapshots are unaffected. Both writes replace whole
    snapshots, so an interrupted job can be completed by rerunning it with the same arguments.
    """
    captures = captures.filter(
        F.col("website").isin(*websites) & F.col("run_date").isin(*run_dates)
    )
    extraction = extract(captures, searches, spec, selector_changes)
    counts = materialize(extraction.counts.drop("title"))
    checks = materialize(check_first_pages(captures, searches, counts))

    is_valid = F.col("searches_unreadable") == 0
    passed_checks = checks.filter(is_valid)
    valid_snapshots = collect_snapshots(passed_checks)
    valid_extraction = replace(
        extraction, known_counts=counts.join(passed_checks, SNAPSHOT_KEYS, "left_semi")
    )
    raw_zone = write_extraction(
        valid_extraction, valid_snapshots, roots.raw, roots.rejects
    )
    (processed_df,) = promote(raw_zone, valid_snapshots, roots.processed)

    totals = processed_df.groupBy(SNAPSHOT_KEYS).agg(
        F.count("*").alias("rows"), F.sum("price").alias("sum")
    )
    return checks.join(totals, SNAPSHOT_KEYS, "left").select(
        *SNAPSHOT_KEYS,
        F.when(is_valid, "published").otherwise("failed").alias("outcome"),
        "searches_tried",
        "searches_unreadable",
        F.when(is_valid, F.zeroifnull("rows")).alias("listings"),
        F.when(is_valid, F.zeroifnull("sum")).alias("price_sum"),
    )


def check_first_pages(
    captures: DataFrame, searches: DataFrame, counts: DataFrame
) -> DataFrame:
    """Count attempted searches, and those without a result count, for each website and run date with captures."""
    captured_urls = captures.select(
        *SNAPSHOT_KEYS, F.col("url").alias("search_url")
    ).distinct()
    search_urls = searches.select(
        "website", "search_url", F.lit(True).alias("tried")
    ).distinct()
    return (
        captured_urls.join(search_urls, ["website", "search_url"], "left")
        .join(counts, SEARCH_KEYS, "left")
        .groupBy(SNAPSHOT_KEYS)
        .agg(
            F.count("tried").alias("searches_tried"),
            F.count_if(F.col("tried") & F.col("result_count").isNull()).alias(
                "searches_unreadable"
            ),
        )
    )
