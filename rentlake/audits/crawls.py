"""Crawl completeness checks that compare each search's crawled results with the count reported by the site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions.numbers import parse_result_count
from rentlake.functions.paging import page_count, parse_page_candidates
from rentlake.operators.listings import rejection_reason
from rentlake.operators.pagination import count_results
from rentlake.operators.relational import make_struct
from rentlake.plans.extraction import Extraction
from rentlake.schemas import SEARCH_KEYS, SNAPSHOT_KEYS
from rentlake.spec import DEFAULT_PAGING, FULL_RESULT_COUNT_RULE, Paging


def run_summary(captures: DataFrame, extraction: Extraction) -> DataFrame:
    """Summarize reported results, pages planned and read, and cards kept and rejected, per search and day.

    Each search gets a row for every day its website was crawled, so skipped searches are included.
    """
    crawl_days = captures.select(SNAPSHOT_KEYS).distinct()
    expected = (
        extraction.searches.select("website", "search_url")
        .distinct()
        .join(crawl_days, "website")
    )

    cards = extraction.pages_read.select(
        *SEARCH_KEYS, F.posexplode_outer("cards").alias("card_pos", "card")
    )
    is_card = F.col("card_pos").isNotNull()
    is_valid = rejection_reason(extraction.spec.rules).isNull()
    crawl_stats = (
        cards.select(*SEARCH_KEYS, "card_pos", "card.*")
        .groupBy(SEARCH_KEYS)
        .agg(
            F.count_if(~is_card | (F.col("card_pos") == 0)).alias("pages_read"),
            F.count_if(is_card).alias("cards_seen"),
            F.count_if(is_valid).alias("cards_kept"),
        )
    )
    return (
        expected.join(extraction.counts.drop("title"), SEARCH_KEYS, "left")
        .join(crawl_stats, SEARCH_KEYS, "left")
        .fillna(0, ["pages_read", "cards_seen", "cards_kept"])
        .withColumn("cards_rejected", F.col("cards_seen") - F.col("cards_kept"))
    )


def compute_crawl_progress(
    pages: DataFrame, searches: DataFrame, paging: Paging = DEFAULT_PAGING
) -> DataFrame:
    """Count the planned pages captured and find the first missing one, per search and day with a first page."""
    counts = count_results(pages, searches, paging).select(*SEARCH_KEYS, "total_pages")
    page_no = F.col("page_no")
    total = F.col("total_pages")
    candidates = pages.select(
        *SNAPSHOT_KEYS,
        "fetched_at",
        F.inline(parse_page_candidates(F.col("url"), paging)),
    )
    captured = candidates.join(counts, SEARCH_KEYS).filter(
        (page_no == 1) | (page_no <= total)
    )
    # Emit a placeholder for each page's successor. The first gap is the lowest page number with no capture.
    page_and_next = F.array(
        F.struct("page_no", "fetched_at"),
        make_struct(page_no=page_no + 1, fetched_at=F.lit(None)),
    )
    by_page = captured.select(*SEARCH_KEYS, total, F.inline(page_and_next)).groupBy(
        *SEARCH_KEYS, total, page_no
    )
    is_captured = F.col("fetched_at").isNotNull()
    pages_captured = F.count_if(is_captured & (page_no <= total))
    return (
        by_page.agg(F.max("fetched_at").alias("fetched_at"))
        .groupBy(*SEARCH_KEYS, total)
        .agg(
            pages_captured.alias("pages_captured"),
            (pages_captured == total).alias("complete"),
            F.min(F.when(~is_captured & (page_no <= total), page_no)).alias(
                "first_missing"
            ),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def find_undercounted_searches(
    counts: DataFrame, paging: Paging = DEFAULT_PAGING
) -> DataFrame:
    """Return searches whose result count was truncated at a thousands separator, with the number of pages missed."""
    full_counts = counts.withColumn(
        "full_count", parse_result_count("title", FULL_RESULT_COUNT_RULE)
    )
    full_pages = page_count(F.col("full_count"), paging.page_size)
    return full_counts.filter(F.col("full_count") > F.col("result_count")).select(
        *SEARCH_KEYS,
        "result_count",
        "full_count",
        "total_pages",
        full_pages.alias("full_pages"),
        (full_pages - F.col("total_pages")).alias("pages_lost"),
    )


def find_duplicate_pages(pages_read: DataFrame) -> DataFrame:
    """Return pages whose cards duplicate an earlier page (`first_page_no`) of the same search.

    Pages are compared by a SHA-256 digest of their card text to avoid shuffling the text itself.
    """
    digests = pages_read.filter(F.size("cards") > 0).select(
        *SEARCH_KEYS,
        "page_no",
        F.sha2(F.to_json("cards"), 256).alias("digest"),
        F.size("cards").cast("bigint").alias("cards"),
    )
    first_occurrences = digests.groupBy(*SEARCH_KEYS, "digest").agg(
        F.min("page_no").alias("first_page_no"), F.count("*").alias("pages")
    )
    duplicates = digests.join(
        first_occurrences.filter(F.col("pages") > 1), [*SEARCH_KEYS, "digest"]
    )
    return duplicates.filter(F.col("page_no") > F.col("first_page_no")).select(
        *SEARCH_KEYS, "page_no", "first_page_no", "cards"
    )
