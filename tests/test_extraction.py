import time
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rentlake.operators.pagination import plan_pages
from rentlake.plans import daily
from rentlake.plans.daily import ZoneRoots, run_daily
from rentlake.plans.extraction import extract, extract_listings
from rentlake.schemas import CARD_POSITION_KEYS, LISTING_COLUMNS
from rentlake.sources.zones import MissingSnapshotError, Zone, read_snapshot
from rentlake.spec import (
    DEFAULT_SELECTORS,
    FULL_NUMBER_RULES,
    FULL_RESULT_COUNT_RULE,
    NumberRule,
    Paging,
    Spec,
)
from tests.builders import (
    DEFAULT_LISTING,
    make_capture,
    card_html,
    day,
    element_html,
    make_dataframe,
    make_timestamp,
    make_single_search,
    page_html,
)
from tests.support import assert_same_rows, collect_tuples


def run_extraction(spark, *captures: dict, **options):
    return extract(
        make_dataframe(spark, "page_captures", captures),
        make_single_search(spark),
        **options,
    )


def make_page_with_price(result_count: int | str | None, price: int) -> str:
    return page_html(result_count, card_html(price=f"R$ {price}"))


def test_parses_valid_cards_and_rejects_invalid_cards_with_first_failure_reason(spark):
    valid_cards = {
        card_html(): {},
        card_html(condominium=""): {"condominium": None},
        card_html(address=""): {"address": ""},
        card_html(features=""): {
            "area": None,
            "bedrooms": None,
            "bathrooms": 1,
            "garage": None,
        },
        card_html(price="R$&nbsp;<b>2</b>.500"): {"price": 2500.0},
        card_html().replace("\n", element_html("price", "R$ 99"), 1): {},
        card_html().replace(
            DEFAULT_SELECTORS["price"], "new geYYII Price-sc-12dh9kl-3"
        ): {},
    }
    invalid_cards = {
        card_html(condominium=None): "missing_condominium",
        card_html(price="Sob consulta"): "unparsable_price",
        card_html(price="Sob consulta", address=None): "missing_address",
    }
    non_cards = [
        card_html().replace(" fvuHxG", ""),
        f"<!-- {card_html()} -->",
        f"<script>{card_html()}</script>",
    ]
    extraction = run_extraction(
        spark, make_capture(1, page_html(10, *non_cards, *invalid_cards, *valid_cards))
    )

    assert collect_tuples(extraction.rejects, "card_pos", "reason") == list(
        enumerate(invalid_cards.values())
    )
    assert_same_rows(
        extraction.listings.select("card_pos", *LISTING_COLUMNS),
        (
            {"card_pos": pos, **DEFAULT_LISTING, **overrides}
            for pos, overrides in enumerate(valid_cards.values(), 3)
        ),
    )


def test_result_count_in_title_determines_which_pages_are_read(spark):
    result_counts = {1: 21, 2: 0, 3: None, 4: "1.234", 5: 2**63 - 1}
    captures = [
        make_capture(
            10 * day_number + page_no,
            make_page_with_price(count, 100),
            page_no,
            day_number,
        )
        for day_number, count in result_counts.items()
        for page_no in (1, 2, 4)
    ]
    expected = [
        (day(1), 1),
        (day(1), 2),
        (day(4), 1),
        (day(5), 1),
        (day(5), 2),
        (day(5), 4),
    ]
    assert (
        collect_tuples(run_extraction(spark, *captures).listings, "run_date", "page_no")
        == expected
    )


def test_uses_latest_successful_capture(spark):
    captures = [
        make_capture(1, make_page_with_price(1, 100), fetched_at=make_timestamp(9)),
        make_capture(2, make_page_with_price(1, 200), fetched_at=make_timestamp(9)),
        make_capture(3, make_page_with_price(1, 300), fetched_at=make_timestamp(8)),
        make_capture(4, None, fetched_at=make_timestamp(10)),
    ]
    assert collect_tuples(
        run_extraction(spark, *captures, *captures).listings, "price"
    ) == [(200.0,)]


def test_spec_overrides_rules_required_fields_and_pagination(spark):
    features = {
        **FULL_NUMBER_RULES.features,
        "suites": NumberRule(r"([0-9]+) suíte", default=0),
    }
    spec = Spec(
        rules=replace(FULL_NUMBER_RULES, features=features, required=("price",)),
        paging=Paging(page_size=1000, result_count=FULL_RESULT_COUNT_RULE),
    )
    html = page_html(
        "1.234", card_html(price="R$ 1.500,75", condominium=None, features="2 suítes")
    )
    captures = make_dataframe(
        spark,
        "page_captures",
        [make_capture(page_no, html, page_no) for page_no in (1, 2, 3)],
    )
    listings = extract_listings(captures, make_single_search(spark), spec)
    assert collect_tuples(listings, "page_no", "price", "suites") == [
        (1, 1500.75, 2),
        (2, 1500.75, 2),
    ]


def test_invalid_utf8_and_oversized_entities_do_not_drop_cards(spark):
    # Synthetic corruption: a 5,000-digit HTML entity and a page truncated inside a multibyte character.
    html = page_html(
        2,
        card_html(price="R$ 100", address=f"Rua &#{'7' * 5000};"),
        card_html(price="R$ 200"),
    )
    truncated_html = F.concat(
        F.col("html").cast("binary"), F.lit("é".encode()[:1])
    ).cast("string")
    captures = make_dataframe(
        spark, "page_captures", [make_capture(1, html)]
    ).withColumn("html", truncated_html)
    listings = extract_listings(captures, make_single_search(spark))
    assert collect_tuples(listings, "price", "address") == [
        (100, "Rua \ufffd"),
        (200, "Rua A, 10"),
    ]


@pytest.mark.parametrize(
    "spec", [Spec(), Spec(rules=FULL_NUMBER_RULES)], ids=["default", "full"]
)
def test_skips_very_long_numbers_in_linear_time(spark, spec):
    features = f"{'1' * 100_000} x 1{'.000' * 50_000} x 70 m² 2 quartos"
    listings = run_extraction(
        spark, make_capture(1, page_html(1, card_html(features=features))), spec=spec
    ).listings
    start_time = time.monotonic()
    assert collect_tuples(listings, "area", "bedrooms", "bathrooms", "garage") == [
        (70, 2, 1, None)
    ]
    assert time.monotonic() - start_time < 30


def test_oversized_page_plan_error_identifies_search(spark):
    with pytest.raises(
        PySparkException,
        match="site0 2024-01-01 https://site0.example/aluguel-0.html announces",
    ):
        plan_pages(
            run_extraction(spark, make_capture(1, page_html(10**15))).counts
        ).collect()


class TestDailyJob:
    @pytest.fixture
    def roots(self, tmp_path) -> ZoneRoots:
        return ZoneRoots(
            f"{tmp_path}/raw", f"{tmp_path}/processed", f"{tmp_path}/rejects"
        )

    @staticmethod
    def run(
        spark, roots: ZoneRoots, pages: dict[int, str], days: list[int]
    ) -> list[tuple]:
        captures = make_dataframe(
            spark,
            "page_captures",
            [
                make_capture(day_number, html, on=day_number)
                for day_number, html in pages.items()
            ],
        )
        report = run_daily(
            captures, make_single_search(spark), roots, ["site0"], map(day, days)
        )
        return collect_tuples(report, "run_date", "outcome", "listings")

    def test_rerun_overwrites_successful_days_and_preserves_failed_and_unrequested_days(
        self, spark, roots
    ):
        initial_html = page_html(2, card_html(price="R$ 100"), card_html(price=None))
        self.run(spark, roots, dict.fromkeys([1, 2, 3, 4], initial_html), [1, 2, 3, 4])
        rerun_pages = {
            1: make_page_with_price(1, 200),
            2: make_page_with_price(0, 200),
            3: "<h1>Blocked</h1>",
            4: make_page_with_price(1, 200),
        }

        report = self.run(spark, roots, rerun_pages, [1, 2, 3])

        assert report == [
            (day(1), "published", 1),
            (day(2), "published", 0),
            (day(3), "failed", None),
        ]
        for root in (roots.raw, roots.processed):
            prices = collect_tuples(Zone(spark, root).read(), "run_date", "price")
            assert prices == [(day(1), 200.0), (day(3), 100.0), (day(4), 100.0)]
            assert read_snapshot(spark, root, "site0", day(2)).columns == [
                *CARD_POSITION_KEYS,
                *LISTING_COLUMNS,
            ]
        assert collect_tuples(Zone(spark, roots.rejects).read(), "run_date") == [
            (day(3),),
            (day(4),),
        ]

    def test_restart_completes_interrupted_promotion(self, spark, roots, monkeypatch):
        def interrupt(*_):
            raise InterruptedError

        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(daily, "promote", interrupt)
            self.run(spark, roots, {1: make_page_with_price(1, 100)}, [1])
        assert read_snapshot(spark, roots.raw, "site0", day(1)).count() == 1
        with pytest.raises(MissingSnapshotError):
            read_snapshot(spark, roots.processed, "site0", day(1))

        assert self.run(spark, roots, {1: make_page_with_price(1, 100)}, [1]) == [
            (day(1), "published", 1)
        ]
