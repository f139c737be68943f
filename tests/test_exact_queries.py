"""Compare each exact query with its SQL or brute-force reference implementation."""

from collections.abc import Iterable
from importlib.resources import files

import pytest

from rentlake.queries.catalog import QUERIES
from tests.brute_force import archives, listings
from tests.brute_force.pages import CrawlReference
from tests.support import assert_same_rows, run_duckdb_query, read_rows

PASSTHROUGH_QUERIES = [
    "scan_parquet",
    "read_snapshot",
    "write_processed",
    "promote_snapshot",
]
REFERENCE_SQL_NAMES = {
    **{
        name: name
        for name in QUERIES
        if files("rentlake.queries.sql").joinpath(f"{name}.sql").is_file()
    },
    **dict.fromkeys(PASSTHROUGH_QUERIES, "all_listings"),
    "write_raw": "project_listing",
}
# These queries are checked against error bounds in test_estimates, test_models and test_linkage.
INEXACT_QUERIES = {
    *[
        "approx_distinct_offers",
        "approx_rent_quantiles",
        "frequent_addresses",
        "audit_sample",
        "property_register",
    ],
    *(name for name, query in QUERIES.items() if query.__module__.endswith("models")),
}
SIZE_DEPENDENT_QUERIES = [
    "plan_pages",
    "extract_with_site_selectors",
    "union_listings",
    "neighborhood_rents",
    "rent_rollup",
    "rolling_rent_trend",
    "rent_outliers",
    "comparable_rents",
    "clipped_rent_levels",
    "similar_addresses",
    "property_clusters",
]


def expected_rows(name: str, data_dir: str) -> Iterable[dict]:
    if name in REFERENCE_SQL_NAMES:
        return run_duckdb_query(data_dir, REFERENCE_SQL_NAMES[name])
    if name == "scan_pages":
        return read_rows(data_dir, "page_captures")
    if hasattr(CrawlReference, name):
        return getattr(CrawlReference(data_dir), name)()
    return getattr(archives if hasattr(archives, name) else listings, name)(data_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_reference_with_hot_keys_and_broadcasts_disabled(
    spark, odd_dir, tight_limits, name
):
    expected = list(expected_rows(name, odd_dir))
    assert expected
    assert_same_rows(QUERIES[name](spark, odd_dir), expected)
