import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentlake.functions import numbers, paging, paths, text
from rentlake.operators.cleaning import drop_empty
from rentlake.operators.listings import project_listing, rejected_cards
from rentlake.schemas import CARD_TEXT_COLUMNS, LISTING_COLUMNS
from rentlake.spec import FULL_NUMBER_RULES
from tests.brute_force.pages import parse_card
from tests.builders import day, make_dataframe, reading
from tests.support import assert_same_rows, collect_rows, collect_tuples

TEXT_FRAGMENTS = [
    "R$",
    "R$ 1",
    " ",
    "\xa0",
    "\n",
    ".",
    ",",
    "05",
    "9" * 19,
    "３",
    "m²",
    "2 quarto",
    "3 ban",
    "vaga",
    "x",
]
ANY_TEXT = st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map(
    "".join
)

MONEY_CASES = {
    "R$ 1.500": 1500,
    "R$850": 850,
    "R$\xa02.300": 2300,
    "R$ 350 Condomínio": 350,
    "R$ 1.500,75": 1500,
    "R$ 1.250.000": 1250,
    "R$ 12.50": 1250,
    "R$ 1..500": 1500,
    "R$ 5 ou R$ 700": 700,
    **dict.fromkeys(["R$ 5", "R$ 0", "R$ 9,90", "r$ 900", "Sob consulta", "", None]),
}
PARSER_CASES = {
    "price": (numbers.parse_price, MONEY_CASES),
    "condominium": (numbers.parse_condominium, MONEY_CASES),
    "area": (
        numbers.parse_area,
        {
            "70 m² tot.": 70,
            "120 m² tot. 90 m² útil": 120,
            "50 a 80 m²": 80,
            "1.200 m²": 200,
            "1.000 m²": 0,
            "45,5 m²": 5,
            "70 m2": None,
            f"{2**63} m²": None,
        },
    ),
    "bedrooms": (
        numbers.parse_bedrooms,
        {"1 quarto": 1, "2 a 3 quartos": 3, "3\nquartos": 3, "2 Quartos": None},
    ),
    "bathrooms": (
        numbers.parse_bathrooms,
        {
            "2 banheiros": 2,
            "3 ban.": 3,
            "4 bancadas": 4,
            "0 banheiros": 0,
            "2 ban": 1,
            "2 ban\n1 vaga": 1,
            "": 1,
        },
    ),
    "garage": (numbers.parse_garage, {"1 vaga": 1, "2 vagas": 2, "sem vaga": None}),
    "full price": (
        lambda value: numbers.parse_price(value, FULL_NUMBER_RULES),
        {"R$ 1.250.000": 1_250_000, "R$ 1.500,75": 1500.75, "R$ 5": 5, "R$ 12.50": 12},
    ),
    "full area": (
        lambda value: numbers.parse_area(value, FULL_NUMBER_RULES),
        {"1.200 m²": 1200, "45,5 m²": 45.5},
    ),
    "result count": (
        numbers.parse_result_count,
        {
            "137 Imóveis": 137,
            "0 Imóveis": 0,
            "1.234 Imóveis": 1,
            "Nenhum imóvel": None,
            f"{2**63}": None,
        },
    ),
    "page count": (
        lambda value: paging.page_count(value.cast("bigint")),
        {
            "137": 7,
            "20": 1,
            "21": 2,
            "0": 0,
            None: None,
            f"{2**63 - 1}": 2**63 // 20 + 1,
        },
    ),
    "page url": (
        lambda value: paging.page_url(value, F.lit(2)),
        {
            "a.html": "a-pagina-2.html",
            "a.html/b.html?c": "a.html/b-pagina-2.html?c",
            "a": "a-pagina-2",
        },
    ),
    "strip": (
        text.strip_text,
        {"\t a b\xa0\n": "a b", " \u3000": "", "\u200ba": "\u200ba", None: None},
    ),
    "fold": (
        text.fold_text,
        {" SÃO\xa0 Brás ": "sao bras", "Acácias": "acacias", None: None},
    ),
    "outline": (text.outline, {"Rua São Brás, 12": "a,9", "R$ 1.500": "a$9.9", "": ""}),
    "snapshot path": (
        lambda value: paths.snapshot_path("raw", value, F.lit(day(2))),
        {"site0": "raw/site0/2024-01-02/site0-2024-01-02.parquet"},
    ),
}


@pytest.mark.parametrize("name", PARSER_CASES)
def test_column_function_returns_expected_values(spark, name):
    function, expected = PARSER_CASES[name]
    input_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("text"))
    assert (
        dict(collect_tuples(input_df.withColumn("value", function(F.col("text")))))
        == expected
    )


def test_parse_page_candidates_inverts_page_url(spark):
    urls = spark.range(1, 12).withColumn(
        "url", F.explode(F.lit(["a.html", "a-pagina-3.html?b.html", "a", ""]))
    )
    candidates = paging.parse_page_candidates(
        paging.page_url(F.col("url"), F.col("id"))
    )
    for row in collect_rows(urls.withColumn("roles", candidates)):
        assert {"search_url": row["url"], "page_no": row["id"]} in row["roles"]


def test_drop_empty_supports_any_and_all_modes(spark):
    df = spark.sql("VALUES ('a', 1), (' ', 2), ('', NULL) AS rows(text, number)")
    assert collect_tuples(drop_empty(df, "all")) == [(" ", 2), ("a", 1)]
    assert collect_tuples(drop_empty(df, "any")) == [("a", 1)]
    assert collect_tuples(drop_empty(df, "any", ["number"])) == [(" ", 2), ("a", 1)]
    with pytest.raises(ValueError, match="'any' or 'all'"):
        drop_empty(df, "some")


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(ANY_TEXT, min_size=20, max_size=60))
def test_parsed_and_rejected_cards_match_reference_parser(spark, texts):
    overrides = [{column: value} for value in texts for column in CARD_TEXT_COLUMNS]
    rows = [reading(card_id, **override) for card_id, override in enumerate(overrides)]
    expected = {
        row["card_id"]: parse_card(
            {column: row[column] for column in CARD_TEXT_COLUMNS}
        )
        for row in rows
    }
    cards = make_dataframe(spark, "card_texts", rows)

    valid_rows = (
        {"card_id": card_id, **values} for card_id, values in expected.items() if values
    )
    assert_same_rows(
        project_listing(cards).select("card_id", *LISTING_COLUMNS), valid_rows
    )
    assert collect_tuples(rejected_cards(cards), "card_id") == [
        (card_id,) for card_id in expected if not expected[card_id]
    ]
