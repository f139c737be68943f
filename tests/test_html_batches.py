"""Check that Python workers process HTML in small Arrow batches, regardless of partition size."""

from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from rentlake.operators.pages import select_text
from rentlake.queries.catalog import QUERIES
from rentlake.session import cap_size_settings, session_settings
from rentlake.spec import DEFAULT_SELECTORS
from tests.builders import SEARCH_URL, make_capture, card_html, page_html, reading
from tests.odd_tables import write_tables
from tests.support import collect_tuples

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
HTML_QUERIES = [
    "extract_after_relaunch",
    "extract_with_learned_layout",
    "learn_card_layout",
    "stream_extract_listings",
    "run_daily",
    "extract_and_export",
    "run_summary",
    "page_count",
    "explode_cards",
    "selector_health",
    "suggest_selectors",
]


@pytest.fixture(scope="module")
def heavy_dir(tmp_path_factory) -> str:
    """Write a dataset with 27 MB of synthetic pages, each padded with a long HTML comment."""
    html = page_html(9000, *[card_html()] * 3, f"<!--{'x' * 300_000}-->")
    captures = [
        make_capture(capture_id, html, on=capture_id % 3 + 1)
        for capture_id in range(90)
    ]
    tables = {
        "page_captures": captures,
        "relaunch_captures": captures,
        "searches": [{"website": "site0", "search_url": SEARCH_URL}],
        "selectors": [
            {"field_name": field, "class_list": classes}
            for field, classes in DEFAULT_SELECTORS.items()
        ],
        "card_texts": [reading(1)],
    }
    return write_tables(tmp_path_factory.mktemp("heavy"), tables)


@pytest.fixture
def batch_sizes(spark, tmp_path, monkeypatch):
    """Return a function that lists `mapInArrow` batch sizes: bytes for 'received', row counts for 'returned'."""
    dataframe_cls = type(spark.range(0))

    def record_sizes(batches, direction, size_fn):
        for batch in batches:
            (tmp_path / f"{direction}-{uuid4()}").write_text(str(size_fn(batch)))
            yield batch

    def spy_map_in_arrow(df, func, schema, map_in_arrow=dataframe_cls.mapInArrow):
        def wrapper(batches):
            return record_sizes(
                func(record_sizes(batches, "received", lambda batch: batch.nbytes)),
                "returned",
                len,
            )

        return map_in_arrow(df, wrapper, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    return lambda direction: [
        int(path.read_text()) for path in tmp_path.glob(f"{direction}-*")
    ]


@pytest.mark.parametrize("name", HTML_QUERIES)
def test_python_workers_receive_html_in_small_batches(
    spark, heavy_dir, batch_sizes, name
):
    QUERIES[name](spark, heavy_dir).toArrow()
    assert sum(batch_sizes("received")) > 27_000_000
    assert max(batch_sizes("received")) < 2_000_000
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None


def test_large_input_batch_yields_small_output_batches(spark, batch_sizes):
    pages = spark.range(0, 1000, 1, 1).withColumn(
        "html", F.format_string("<h1>%d</h1>", "id")
    )
    assert collect_tuples(select_text(pages, {"heading": "<h1>"})) == [
        (i, str(i)) for i in range(1000)
    ]
    assert max(batch_sizes("returned")) <= 128


@pytest.mark.parametrize(
    ("asked", "applied"),
    [("2KB", "2KB"), ("4096", "4096"), ("2000000b", "1m"), ("1g", "1m")],
)
def test_size_setting_is_capped_but_never_increased(spark, asked, applied):
    with session_settings(spark, {ARROW_BATCH_BYTES_KEY: asked}):
        assert cap_size_settings(spark, {ARROW_BATCH_BYTES_KEY: "1m"}) == {
            ARROW_BATCH_BYTES_KEY: applied
        }
