"""Builders for test rows and HTML pages. All websites, addresses and listings are synthetic."""

import io
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rentlake.schemas import TABLE_SCHEMAS
from rentlake.spec import DEFAULT_SELECTORS

SEARCH_URL = "https://site0.example/aluguel-0.html"
DEFAULT_CARD = {
    "price": "R$ 1.500",
    "condominium": "R$ 350 Condomínio",
    "address": " Rua A, 10 ",
    "neighborhood": "Centro, Cidade 0",
    "features": "70 m² tot. 2 quartos 2 ban. 1 vaga",
}
DEFAULT_LISTING = {
    "price": 1500.0,
    "condominium": 350.0,
    "address": "Rua A, 10",
    "neighborhood": "Centro, Cidade 0",
    "area": 70,
    "bedrooms": 2,
    "bathrooms": 2,
    "garage": 1,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 2024-01-01."""
    return date(2024, 1, 1) + timedelta(number - 1)


def make_timestamp(minutes: float) -> datetime:
    return datetime(2024, 1, 1, 5, tzinfo=UTC) + timedelta(minutes=minutes)


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    fields = (field.split() for field in TABLE_SCHEMAS[table].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[type_name] for name, type_name in fields}),
    )


def make_dataframe(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def parquet_bytes(columns: dict) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def listing(row_id: int, on: int = 1, **values) -> dict:
    return {"row_id": row_id, **_default_card_position(on), **DEFAULT_LISTING, **values}


def reading(card_id: int, on: int = 1, **values) -> dict:
    texts = {f"{field}_text": text for field, text in DEFAULT_CARD.items()}
    return {
        "card_id": card_id,
        **_default_card_position(on),
        "read_at": make_timestamp(0),
        **texts,
        **values,
    }


def make_capture(
    capture_id: int, html: str | None, page_no: int = 1, on: int = 1, **values
) -> dict:
    """Build a page capture row. By default, `fetched_at` increases with `capture_id`."""
    url = (
        SEARCH_URL
        if page_no == 1
        else SEARCH_URL.replace(".html", f"-pagina-{page_no}.html")
    )
    timestamps = {
        "fetched_at": make_timestamp(capture_id),
        "stored_at": make_timestamp(capture_id + 1),
    }
    page_key = {"website": "site0", "run_date": day(on), "url": url}
    return {"capture_id": capture_id, **page_key, **timestamps, "html": html, **values}


def make_single_search(spark: SparkSession) -> DataFrame:
    return make_dataframe(
        spark, "searches", [{"website": "site0", "search_url": SEARCH_URL}]
    )


def element_html(field: str, content: str | None) -> str:
    return (
        ""
        if content is None
        else f'<div class="{DEFAULT_SELECTORS[field]}">{content}</div>'
    )


def card_html(**texts: str | None) -> str:
    """Render a listing card, overriding the default field texts. Pass None to omit an element."""
    return element_html(
        "card",
        "\n".join(
            element_html(field, text)
            for field, text in {**DEFAULT_CARD, **texts}.items()
        ),
    )


def page_html(count: int | str | None, *cards: str) -> str:
    title = element_html(
        "title", None if count is None else f"{count} Imóveis para alugar"
    )
    return f"<html><body>{title}<main>{''.join(cards)}</main></body></html>"


def _default_card_position(on: int) -> dict:
    return {
        "website": "site0",
        "run_date": day(on),
        "search_url": SEARCH_URL,
        "page_no": 1,
        "card_pos": 0,
    }
