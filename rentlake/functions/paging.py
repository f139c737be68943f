"""Pagination expressions for computing page counts and for building and parsing page URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlake.functions.numbers import integer_divide
from rentlake.functions.text import empty_to_null
from rentlake.spec import DEFAULT_PAGING, Paging


def page_count(
    result_count: Column, page_size: int = DEFAULT_PAGING.page_size
) -> Column:
    """Return the number of pages needed for `result_count` results."""
    return integer_divide(result_count, page_size) + (
        result_count % page_size > 0
    ).cast("bigint")


def page_url(
    search_url: Column, page_no: Column, paging: Paging = DEFAULT_PAGING
) -> Column:
    """Build the URL of a search results page. Page 1 uses the search URL unchanged."""
    stem, suffix = _split_at_extension(search_url, paging)
    paginated_url = F.concat(stem, F.lit(paging.marker), page_no.cast("string"), suffix)
    return F.when(page_no == 1, search_url).otherwise(paginated_url)


def parse_page_candidates(url: Column, paging: Paging = DEFAULT_PAGING) -> Column:
    """Return every `(search_url, page_no)` pair that `page_url` maps to `url`.

    Any URL may be a first page; one with a page marker may also be a later page of a shorter search URL.
    """
    stem, suffix = _split_at_extension(url, paging)
    marker_pattern = rf"(?s)^(.*)\Q{paging.marker}\E([1-9][0-9]*)\z"
    page_no = empty_to_null(F.regexp_extract(stem, marker_pattern, 2)).try_cast(
        "bigint"
    )
    search_url = F.concat(F.regexp_extract(stem, marker_pattern, 1), suffix)
    first_page = F.struct(
        url.alias("search_url"), F.lit(1).cast("bigint").alias("page_no")
    )
    later_page = F.struct(search_url.alias("search_url"), page_no.alias("page_no"))
    return F.when(page_no >= 2, F.array(first_page, later_page)).otherwise(
        F.array(first_page)
    )


def strip_page_markers(url: Column | str, paging: Paging = DEFAULT_PAGING) -> Column:
    """Remove all page markers from the URL, so the first and later pages of a search share the same value."""
    return F.regexp_replace(url, rf"\Q{paging.marker}\E[0-9]+", "")


def _split_at_extension(url: Column, paging: Paging) -> tuple[Column, Column]:
    suffix = F.regexp_extract(url, rf"(?s)^.*(\Q{paging.extension}\E.*)", 1)
    return F.left(url, F.length(url) - F.length(suffix)), suffix
