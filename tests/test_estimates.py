"""Check that sketches and samples stay within their error bounds."""

import statistics
from collections import Counter

from pyspark.sql import functions as F

from rentlake.audits.parsing import audit_sample
from rentlake.market import sketches
from rentlake.queries import audits, market
from rentlake.sources.tables import read_table
from tests.brute_force.listings import group_rows, offer_of
from tests.builders import listing
from tests.support import collect_rows, run_duckdb_query, read_rows, collect_tuples


def generate_listings(spark, num_rows: int, **overrides):
    defaults = {name: F.lit(value) for name, value in listing(0).items()}
    return spark.range(0, num_rows, 1, 5).withColumns({**defaults, **overrides})


def test_distinct_offers(spark, data_dir):
    rows_by_site = group_rows(
        read_rows(data_dir, "raw_listings"), lambda row: row["website"]
    )
    estimates = collect_rows(market.approx_distinct_offers(spark, data_dir))
    assert len(estimates) == len(run_duckdb_query(data_dir, "snapshot_path"))
    for estimate in estimates:
        history = rows_by_site[estimate["website"]]
        for column, days in {
            "offers_day": 1,
            "offers_week": 7,
            "offers_to_date": 10**6,
        }.items():
            window_rows = (
                row
                for row in history
                if 0 <= (estimate["run_date"] - row["run_date"]).days < days
            )
            exact_count = len(set(map(offer_of, window_rows)))
            assert abs(estimate[column] - exact_count) <= max(2, 0.05 * exact_count)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    daily_sketches = sketches.build_offer_sketches(
        generate_listings(spark, 300_000, area=F.col("id") % 200_000)
    )
    assert len(daily_sketches.first().sketch) < 2**14 + 64
    assert (
        abs(
            sketches.approx_distinct_offers(daily_sketches).first().offers_to_date
            - 200_000
        )
        < 6_000
    )


def test_rent_quantiles(spark, data_dir):
    city_by_row_id = {
        row["row_id"]: row["city"] for row in run_duckdb_query(data_dir, "priced_rows")
    }
    rows_by_city = group_rows(
        read_rows(data_dir, "raw_listings"),
        lambda row: city_by_row_id.get(row["row_id"]),
    )
    estimates = collect_tuples(market.approx_rent_quantiles(spark, data_dir))
    assert len(estimates) == 6 * len(set(city_by_row_id.values()))
    for city, percentile, listing_count, estimate in estimates:
        prices = [row["price"] for row in rows_by_city[city]]
        assert listing_count == len(prices) and estimate in prices
        assert (
            sum(price < estimate for price in prices)
            <= (percentile / 100 + 0.005) * listing_count + 1
        )
        assert (
            sum(price <= estimate for price in prices)
            >= (percentile / 100 - 0.005) * listing_count - 1
        )


def assert_frequency_estimates(
    estimates: dict[str, int], exact_counts: Counter
) -> None:
    tolerance = 0.0005 * exact_counts.total()
    assert {
        address for address, count in exact_counts.items() if count >= 2 * tolerance
    } <= estimates.keys()
    for address, estimate in estimates.items():
        assert (
            exact_counts[address] >= tolerance
            and abs(estimate - exact_counts[address]) <= tolerance
        )


def test_frequent_addresses(spark, data_dir):
    exact_counts = Counter(
        row["address"]
        for row in run_duckdb_query(data_dir, "plain_rows")
        if row["address"]
    )
    assert_frequency_estimates(
        dict(collect_tuples(market.frequent_addresses(spark, data_dir))), exact_counts
    )


def test_frequent_addresses_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    frequent = F.when(row_id % 1000 < 50, row_id % 1000)
    infrequent = F.when(row_id % 2300 < 100, 100 + row_id % 2300)
    address = F.coalesce(frequent, infrequent, -row_id)
    listings = generate_listings(spark, 400_000, address=address.cast("string"))
    exact_counts = Counter(listings.select("address").toArrow()["address"].to_pylist())
    assert_frequency_estimates(
        dict(collect_tuples(sketches.frequent_addresses(listings))), exact_counts
    )


def test_audit_sample(spark, medium_dir):
    cards = {
        row["card_id"]: row
        for row in run_duckdb_query(medium_dir, "stream_parse_cards")
    }
    strata = group_rows(
        cards.values(), lambda row: (row["website"], row["reason"] or "kept")
    )
    sample = audits.audit_sample(spark, medium_dir)
    sample_by_stratum = group_rows(
        collect_rows(sample), lambda row: (row["website"], row["outcome"])
    )
    below_median = []
    for stratum, rows in strata.items():
        ids, sampled_ids = (
            {row["card_id"] for row in group}
            for group in (rows, sample_by_stratum[stratum])
        )
        assert sampled_ids <= ids and len(sampled_ids) == len(
            sample_by_stratum[stratum]
        ) == min(20, len(ids))
        assert {row["stratum_size"] for row in sample_by_stratum[stratum]} == {len(ids)}
        below_median += [
            card_id < statistics.median(ids) for card_id in sampled_ids if len(ids) > 20
        ]
    assert 0.4 < statistics.mean(below_median) < 0.6
    assert collect_tuples(
        audit_sample(read_table(spark, medium_dir, "card_texts").repartition(5))
    ) == collect_tuples(sample)
