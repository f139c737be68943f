"""Check that selectors learned from pages alone extract every listing with no false positives."""

import re
from statistics import mean

import pytest

from rentlake.functions.markup import Page
from rentlake.models.layout import extract_with_learned_layout, learn_card_layout
from rentlake.models.page_votes import compute_page_votes
from rentlake.models.wording import TokenModel, fit_token_model
from rentlake.queries import models
from rentlake.schemas import LISTING_COLUMNS
from rentlake.sources.tables import read_table
from rentlake.spec import DEFAULT_SELECTORS
from tests.brute_force.pages import CrawlReference
from tests.builders import (
    DEFAULT_LISTING,
    make_capture,
    card_html,
    make_dataframe,
    make_single_search,
    page_html,
)
from tests.support import assert_same_rows, run_duckdb_query, collect_tuples

NEW_CLASSES = {field: f"x{len(field)}{field[0]}" for field in DEFAULT_SELECTORS}
NEIGHBORHOODS = ["Alto, São Brás", "Setor 2, São Brás", "Alto, Cidade 1"]
DISTRACTOR_HTML = (
    '<p class="was"><s>R$ 9.900</s></p><p class="tax">IPTU R$ 80</p><p class="sum">Total R$ 2.000</p>'
    '<p class="by">Imobiliária Sol, loja 2</p><p class="pics">12 fotos</p>'
)


def make_redesigned_page(neighborhood: str, filters: int = 30) -> str:
    features = "".join(
        f'<p class="item">{item}'
        for item in ["70 m² tot.", "2 quartos", "2 ban.", "1 vaga"]
    )
    cards = (
        card_html(price=f"R$ 1.{digit}00", neighborhood=neighborhood, features=features)
        for digit in "123456"
    )
    noisy_cards = (
        re.sub("</div>$", f"{DISTRACTOR_HTML}</div>", card) for card in cards
    )
    menu = (
        '<p class="menu">24 horas</p><ul>'
        + '<li class="filter">Centro, São Brás' * filters
        + "</ul>"
    )
    html = menu + page_html(6, '<div class="list">', *noisy_cards, "</div>")
    for field, classes in DEFAULT_SELECTORS.items():
        html = html.replace(classes, NEW_CLASSES[field])
    return html


@pytest.fixture(scope="module")
def known_cards(spark, medium_dir):
    return read_table(spark, medium_dir, "card_texts")


def test_learns_new_css_classes_regardless_of_neighborhood_names(spark, known_cards):
    capture_rows = [
        make_capture(day_number, make_redesigned_page(name), on=day_number)
        for day_number, name in enumerate(NEIGHBORHOODS, 1)
    ]
    captures = make_dataframe(
        spark,
        "page_captures",
        [*capture_rows, make_capture(8, None), make_capture(9, "", page_no=2)],
    )

    layout = learn_card_layout(captures, known_cards)
    listings = extract_with_learned_layout(
        captures, make_single_search(spark), known_cards
    )

    assert collect_tuples(layout, "field_name", "class_list") == sorted(
        [*NEW_CLASSES.items()] * 3
    )
    expected = [
        {"neighborhood": name, "price": price}
        for name in NEIGHBORHOODS
        for price in range(1100, 1700, 100)
    ]
    assert_same_rows(
        listings.select(LISTING_COLUMNS),
        ({**DEFAULT_LISTING, **values} for values in expected),
    )


def test_unclosed_elements_are_read_once_regardless_of_nesting_depth(
    known_cards, monkeypatch
):
    token_model = fit_token_model(known_cards)
    texts = []
    original_of_text = TokenModel.of_text
    monkeypatch.setattr(
        TokenModel,
        "of_text",
        lambda self, text: texts.append(text) or original_of_text(self, text),
    )
    html = make_redesigned_page(NEIGHBORHOODS[0], filters=5000)
    votes = compute_page_votes(Page(html), token_model, 20)
    assert sum(map(len, texts)) < len(html) and len(votes) < 100


def test_learned_selectors_match_configured_selectors_and_cover_unrecorded_redesigns(
    spark, medium_dir
):
    listings = models.extract_with_learned_layout(spark, medium_dir)
    reference_rows = {
        tuple(row[name] for name in listings.columns)
        for row in CrawlReference(medium_dir).extract_with_site_selectors()
    }
    extracted_rows = set(collect_tuples(listings))
    reference_snapshots = {row[:2] for row in reference_rows}
    assert {
        row for row in extracted_rows if row[:2] in reference_snapshots
    } == reference_rows
    assert extracted_rows > reference_rows


def test_most_listings_after_relaunch_match_previous_listings(spark, medium_dir):
    columns = ["website", *LISTING_COLUMNS]
    previous_rows = {
        tuple(row[name] for name in columns)
        for row in run_duckdb_query(medium_dir, "project_listing")
    }
    extracted_rows = collect_tuples(
        models.extract_after_relaunch(spark, medium_dir), *columns
    )
    assert {row[0] for row in extracted_rows if row in previous_rows} == {
        row[0] for row in previous_rows
    }
    assert mean(row in previous_rows for row in extracted_rows) > 0.55
