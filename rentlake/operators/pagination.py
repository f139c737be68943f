"""Compute the expected pages of each search and match them against the captured pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions.numbers import parse_result_count
from rentlake.functions.paging import page_count, parse_page_candidates, page_url
from rentlake.operators.pages import get_latest_pages, parse_titles, materialize_parsed
from rentlake.operators.sizing import fits_broadcast
from rentlake.schemas import PAGE_KEYS, SEARCH_KEYS
from rentlake.spec import DEFAULT_PAGING, DEFAULT_SPEC, Paging, Spec

PAGES_PER_CHUNK = 10_000
MAX_PAGES_PER_SEARCH = 10**10


def parse_first_page_titles(
    captures: DataFrame, searches: DataFrame, spec: Spec = DEFAULT_SPEC
) -> DataFrame:
    """Return pages with their parsed `title`, including the first page of every search.

    Other pages are skipped when the search list is small enough to broadcast, so filtering needs no shuffle.
    """
    first_page_urls = searches.select("website", F.col("search_url").alias("url"))
    if fits_broadcast(first_page_urls):
        captures = captures.join(
            F.broadcast(first_page_urls), ["website", "url"], "left_semi"
        )
    return materialize_parsed(get_latest_pages(parse_titles(captures, spec.selectors)))


def count_results(
    pages: DataFrame, searches: DataFrame, paging: Paging = DEFAULT_PAGING
) -> DataFrame:
    """Return `title`, `result_count` and `total_pages` for each search and run date with a first page in `pages`.

    Both numbers are null if the title contains no result count.
    """
    titles = pages.select(
        "website", "run_date", F.col("url").alias("search_url"), "title"
    )
    first_pages = titles.join(searches, ["website", "search_url"], "left_semi")
    counts = first_pages.select(
        *SEARCH_KEYS,
        "title",
        parse_result_count("title", paging.result_count).alias("result_count"),
    )
    return counts.withColumn(
        "total_pages", page_count(F.col("result_count"), paging.page_size)
    )


def plan_pages(counts: DataFrame, paging: Paging = DEFAULT_PAGING) -> DataFrame:
    """Generate one row per search, run date and page number from 1 to `total_pages`, with the page's `url`.

    A title can report an arbitrarily large count, so each search is split into chunks that are expanded in
    parallel. A search that exceeds `MAX_PAGES_PER_SEARCH` raises an error identifying it.
    """
    total_pages = F.col("total_pages")
    error_message = F.format_string(
        "The search %s announces %s pages, too many to list.",
        F.concat_ws(" ", *SEARCH_KEYS),
        total_pages,
    )
    validated_total = F.when(
        total_pages <= MAX_PAGES_PER_SEARCH, total_pages
    ).otherwise(F.raise_error(error_message))
    chunks = counts.filter(total_pages >= 1).select(
        *SEARCH_KEYS,
        "result_count",
        "total_pages",
        F.explode(F.sequence(F.lit(1), validated_total, F.lit(PAGES_PER_CHUNK))).alias(
            "first_page"
        ),
    )
    page_numbers = F.sequence(
        "first_page", F.least(F.col("first_page") + (PAGES_PER_CHUNK - 1), total_pages)
    )
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    planned_pages = chunks.repartition(
        parallelism, *SEARCH_KEYS, "first_page"
    ).withColumn("page_no", F.explode(page_numbers))
    url = page_url(F.col("search_url"), F.col("page_no"), paging)
    return planned_pages.select(
        *SEARCH_KEYS, "page_no", url.alias("url"), "result_count", "total_pages"
    )


def filter_planned_pages(
    pages: DataFrame, counts: DataFrame, paging: Paging = DEFAULT_PAGING
) -> DataFrame:
    """Keep the pages that `plan_pages` would generate, adding `search_url` and `page_no`.

    The search and page number are parsed from each URL, so the cost scales with the captured pages rather
    than with the counts reported in titles.
    """
    candidates = pages.select(
        "*", F.inline(parse_page_candidates(F.col("url"), paging))
    )
    joined_df = candidates.join(counts.select(*SEARCH_KEYS, "total_pages"), SEARCH_KEYS)
    return joined_df.filter(F.col("page_no") <= F.col("total_pages")).drop(
        "total_pages"
    )


def match_pages(planned_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """Label each page with a `state`: 'matched', 'missing' (planned only) or 'stray' (captured only)."""
    joined_df = planned_pages.select(*PAGE_KEYS, "search_url", "page_no").join(
        pages.select(*PAGE_KEYS, "capture_id"), PAGE_KEYS, "full"
    )
    state = (
        F.when(F.col("page_no").isNull(), "stray")
        .when(F.col("capture_id").isNull(), "missing")
        .otherwise("matched")
    )
    return joined_df.select(
        *PAGE_KEYS, "search_url", "page_no", state.alias("state"), "capture_id"
    )
