import shlex

import pyarrow.parquet as pq

from rentlake.cli import main
from rentlake.schemas import LISTING_COLUMNS
from rentlake.sources.zones import Zone
from rentlake.spec import DEFAULT_SELECTORS
from tests.builders import (
    SEARCH_URL,
    make_arrow_table,
    make_capture,
    card_html,
    listing,
    page_html,
    parquet_bytes,
)
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, run_duckdb_query, collect_tuples


def run(command: str) -> int:
    return main(shlex.split(command))


def test_end_to_end_from_captures_to_csv_export(spark, tmp_path):
    html = page_html(
        1, card_html(address='Rua "A", 1', condominium="", neighborhood="")
    )
    tables = {
        "page_captures": [make_capture(1, html), make_capture(2, None, on=2)],
        "searches": [{"website": "site0", "search_url": SEARCH_URL}],
        "selectors": [
            {"field_name": name, "class_list": classes}
            for name, classes in DEFAULT_SELECTORS.items()
        ],
    }
    data_arg = f"--data {write_tables(tmp_path, tables)}"
    raw_arg = f"--raw {tmp_path}/raw"
    first_day_args = "--websites site0 --days 2024-01-01"

    assert (
        run(f"daily {data_arg} {raw_arg} --processed {tmp_path}/daily {first_day_args}")
        == 0
    )
    assert (
        run(
            f"daily {data_arg} {raw_arg} --processed {tmp_path}/daily {first_day_args} 2024-01-02"
        )
        == 1
    )
    run(f"promote {raw_arg} --processed {tmp_path}/cleaned {first_day_args} --clean")
    run(
        f"backfill {raw_arg} --processed {tmp_path}/all --ledger {tmp_path}/l --first-day 2024-01-01 --last-day 2024-01-09"
    )
    run(f"export --zone {tmp_path}/all --output {tmp_path}/csv {first_day_args}")

    assert collect_tuples(
        Zone(spark, f"{tmp_path}/cleaned").read(), "neighborhood"
    ) == [(None,)]
    (csv_path,) = (tmp_path / "csv").glob("*.csv")
    assert csv_path.read_text().splitlines() == [
        ",".join(LISTING_COLUMNS),
        '1500.0,,"Rua ""A"", 1",,70,2,2,1',
    ]


def test_import_files(spark, tmp_path):
    snapshot_dir = tmp_path / "archive" / "s" / "2024-01-01"
    snapshot_dir.mkdir(parents=True)
    (snapshot_dir / "s-2024-01-01.parquet").write_bytes(
        parquet_bytes({"garage": [2.0]})
    )
    run(
        f"import-files --archive {tmp_path}/archive --zone {tmp_path}/zone --quarantine {tmp_path}/refused"
    )
    assert collect_tuples(
        Zone(spark, f"{tmp_path}/zone").read(), "website", "garage"
    ) == [("s", 2)]


def test_stream(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("raw_listings", [listing(7)]),
        tmp_path / "inbox" / "rows.parquet",
    )
    run(f"stream promote --inbox {tmp_path}/inbox --root {tmp_path}/job")
    assert collect_tuples(
        Zone(spark, f"{tmp_path}/job/processed").read(), "row_id"
    ) == [(7,)]


def test_query(spark, odd_dir, tmp_path):
    run(f"query volume_anomalies --data {odd_dir} --output {tmp_path}/result")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        run_duckdb_query(odd_dir, "volume_anomalies"),
    )
