import re

import pytest

from rentlake.market.history import fill_snapshot_gaps
from rentlake.operators.sizing import MAX_GROUP_ROWS
from rentlake.session import session_settings
from tests.builders import day, make_dataframe, listing
from tests.support import collect_tuples


@pytest.fixture
def offer_shuffles(capsys):
    """Return a function that lists the hash partitioning of each shuffle of offer rows, in execution order."""

    def get_partitionings(df) -> list[str]:
        df.explain("formatted")
        return re.findall(
            r"\) Exchange\nInput .*address.*\nArguments: hashpartitioning(.*)",
            capsys.readouterr().out,
        )

    return get_partitionings


def test_daily_price_aggregation_and_window_share_one_shuffle(spark, offer_shuffles):
    listings = make_dataframe(spark, "raw_listings", [listing(1, 1), listing(2, 3)])
    assert len(offer_shuffles(fill_snapshot_gaps(listings))) == 1


def test_shuffle_partitions_scale_with_row_count(spark, offer_shuffles):
    listings = (
        spark.range(1_000_000)
        .toDF("area")
        .crossJoin(make_dataframe(spark, "raw_listings", [listing(1)]).drop("area"))
    )
    offer_partitioning = offer_shuffles(fill_snapshot_gaps(listings))[-1]
    assert int(re.search(r", (\d+)\)", offer_partitioning)[1]) >= 10


def test_hot_key_is_preaggregated_by_day_before_shuffling_by_offer(
    spark, offer_shuffles
):
    hot_key_rows = [
        listing(row_id, 1 + row_id % 2 * 2, address=None, price=100.0 + row_id)
        for row_id in range(20)
    ]
    with session_settings(spark, {MAX_GROUP_ROWS: "6"}):
        filled_df = fill_snapshot_gaps(
            make_dataframe(spark, "raw_listings", [*hot_key_rows, listing(20, 2)])
        )
    assert ["run_date" in keys for keys in offer_shuffles(filled_df)] == [True, False]
    assert collect_tuples(filled_df, "address", "run_date", "price", "origin") == [
        (None, day(1), 100.0, "seen"),
        (None, day(2), 100.0, "missing_offer"),
        (None, day(3), 101.0, "seen"),
        ("Rua A, 10", day(2), 1500.0, "seen"),
    ]


@pytest.mark.parametrize("max_group_rows", ["0", "2", "1000"])
def test_handles_nulls_duplicates_and_invalid_prices_at_any_skew_threshold(
    spark, max_group_rows
):
    null_fields = dict.fromkeys(
        ["address", "neighborhood", "area", "bedrooms", "bathrooms", "garage"]
    )
    rows = [
        *[listing(1, 1, price=900.0, **null_fields)] * 2,
        listing(2, 1, price=800.0, **null_fields),
        listing(3, 4, **null_fields),
        listing(4, 8, **null_fields),
        listing(5, 2, address=""),
        listing(6, 1, website=None),
        listing(7, 3, website=None),
        listing(8, run_date=None),
        *(
            listing(9 + n, 3, price=price)
            for n, price in enumerate([None, 0.0, -1.0, float("nan"), float("inf")])
        ),
    ]
    with session_settings(spark, {MAX_GROUP_ROWS: max_group_rows}):
        filled_df = fill_snapshot_gaps(make_dataframe(spark, "raw_listings", rows))
    assert collect_tuples(
        filled_df, "website", "address", "run_date", "seen_on", "price", "origin"
    ) == [
        (None, "Rua A, 10", day(1), day(1), 1500.0, "seen"),
        (None, "Rua A, 10", day(2), day(1), 1500.0, "missing_snapshot"),
        (None, "Rua A, 10", day(3), day(3), 1500.0, "seen"),
        ("site0", None, day(1), day(1), 800.0, "seen"),
        ("site0", None, day(2), day(1), 800.0, "missing_offer"),
        ("site0", None, day(3), day(1), 800.0, "missing_snapshot"),
        ("site0", None, day(4), day(4), 1500.0, "seen"),
        ("site0", None, day(8), day(8), 1500.0, "seen"),
        ("site0", "", day(2), day(2), 1500.0, "seen"),
    ]


def test_returns_empty_history_when_all_prices_are_null(spark):
    assert fill_snapshot_gaps(
        make_dataframe(spark, "raw_listings", [listing(1, price=None)])
    ).isEmpty()
