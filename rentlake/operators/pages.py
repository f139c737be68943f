"""Single-pass parsing of captured HTML. Parsing runs in the scan stage to avoid shuffling HTML."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rentlake.functions.markup import Page, make_page_parser
from rentlake.operators.relational import keep_last
from rentlake.operators.selectors import get_selector, with_selectors
from rentlake.operators.sizing import Transform, repartition_small_scan
from rentlake.schemas import CARD_FIELDS, PAGE_KEYS, to_ddl
from rentlake.scratch import materialize
from rentlake.session import held_settings, cap_size_settings

CAPTURE_ORDER = ["fetched_at", "capture_id"]

# By default, Spark would send each Python worker thousands of pages per batch.
_ARROW_BATCH_LIMITS = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
_PAGES_PER_BATCH = 128


def map_html(
    pages: DataFrame,
    extract_fn: Callable[[Page, list], tuple],
    schema: str,
    selectors: Sequence[Column] = (),
) -> DataFrame:
    """Replace `html` with the `schema` columns that `extract_fn` returns for each page and its row's selectors.

    Rows with null html are dropped. Invalid UTF-8, such as at the end of a truncated page, becomes U+FFFD.
    Results are emitted in small batches. Use `materialize_parsed` to also limit the size of the input batches.
    """
    passthrough_schema = pages.drop("html", "selectors").schema
    extracted_schema = StructType.fromDDL(schema)
    extracted_type = to_arrow_type(extracted_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_page = make_page_parser()
        for batch in batches:
            for offset in range(0, len(batch), _PAGES_PER_BATCH):
                *passthrough_cols, html_col, selectors_col = batch.slice(
                    offset, _PAGES_PER_BATCH
                ).columns
                records = [
                    extract_fn(parse_page(html.as_py()), row_selectors)
                    for html, row_selectors in zip(html_col, selectors_col.to_pylist())
                ]
                yield pa.record_batch(
                    passthrough_cols + pa.array(records, extracted_type).flatten(),
                    passthrough_schema.names + extracted_schema.names,
                )

    loaded_pages = pages.where(F.col("html").isNotNull())
    html = F.make_valid_utf8("html").alias("html")
    input_df = loaded_pages.select(
        *passthrough_schema.names,
        html,
        F.array(*selectors).cast("array<string>").alias("selectors"),
    )
    return input_df.mapInArrow(
        parse_batches, StructType(passthrough_schema.fields + extracted_schema.fields)
    )


def materialize_parsed(
    df: DataFrame, materialize_fn: Transform = materialize
) -> DataFrame:
    """Materialize a DataFrame derived from `map_html`, limiting each Python worker to about 1 MB of HTML at a time."""
    with held_settings(
        df.sparkSession, cap_size_settings(df.sparkSession, _ARROW_BATCH_LIMITS)
    ):
        return materialize_fn(df)


def select_text(
    pages: DataFrame,
    page_fields: Mapping[str, Column | str],
    card: Column | str | None = None,
    card_fields: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Replace `html` with the visible text of the first element that matches each selector.

    Each entry in `page_fields` becomes a column. A `card` selector also adds `cards`, an array with one
    struct of `card_fields` per card, in document order. A missing element yields null and an empty element
    yields ''. Pass a selector as a string, or as a column if it varies by page.
    """
    card_fields = card_fields or {}
    column_types = dict.fromkeys(page_fields, "string")
    if card is not None:
        column_types["cards"] = (
            f"array<struct<{to_ddl(dict.fromkeys(card_fields, 'string'))}>>"
        )
    num_page_fields = len(page_fields)
    include_cards = card is not None

    def extract_fields(page: Page, selectors: list) -> tuple:
        matches = [page.find(selector) for selector in selectors]
        texts = tuple(
            page.text(page.first(elements)) for elements in matches[:num_page_fields]
        )
        if not include_cards:
            return texts
        cards, *field_matches = matches[num_page_fields:]
        return *texts, [
            tuple(
                [
                    page.text(page.first(elements, card_element))
                    for elements in field_matches
                ]
            )
            for card_element in cards
        ]

    selectors = [
        F.lit(selector)
        for selector in (*page_fields.values(), card, *card_fields.values())
    ]
    return map_html(pages, extract_fields, to_ddl(column_types), selectors)


def filter_loaded_captures(captures: DataFrame) -> DataFrame:
    """Return successfully loaded captures with only the columns needed for parsing."""
    return repartition_small_scan(
        captures.where(F.col("html").isNotNull()).select(
            *PAGE_KEYS, *CAPTURE_ORDER, "html"
        )
    )


def parse_titles(captures: DataFrame, selectors: Mapping[str, str]) -> DataFrame:
    """Extract the `title` from each loaded capture."""
    return select_text(
        filter_loaded_captures(captures), {"title": selectors.get("title")}
    )


def parse_captures(
    captures: DataFrame,
    selectors: Mapping[str, str],
    selector_changes: DataFrame | None = None,
) -> DataFrame:
    """Extract `title` and `cards` from each loaded capture, using the selectors in effect on its run date."""
    return select_text(
        with_selectors(filter_loaded_captures(captures), selectors, selector_changes),
        page_fields={"title": get_selector("title")},
        card=get_selector("card"),
        card_fields={f"{field}_text": get_selector(field) for field in CARD_FIELDS},
    )


def get_latest_pages(parsed_captures: DataFrame) -> DataFrame:
    """Return the latest capture for each website, run date and URL."""
    return keep_last(parsed_captures, PAGE_KEYS, CAPTURE_ORDER)


def explode_cards(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per card with its page's `keys`, its zero-based `card_pos` and its text fields."""
    cards = pages.select(*keys, F.posexplode("cards").alias("card_pos", "card"))
    return cards.select(*keys, "card_pos", "card.*")
