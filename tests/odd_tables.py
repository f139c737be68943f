"""Small input tables of edge-case rows. All data, including the corrupt files, is synthetic."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from rentlake.schemas import LISTING_COLUMNS, TABLE_SCHEMAS
from rentlake.spec import DEFAULT_SELECTORS
from tests.builders import (
    DEFAULT_CARD,
    DEFAULT_LISTING,
    make_arrow_table,
    make_capture,
    card_html,
    day,
    listing,
    make_timestamp,
    page_html,
    parquet_bytes,
    reading,
)

NAN, INFINITY = float("nan"), float("inf")

# Includes names that could be mangled when used as directory names or partition values.
WEBSITES = ["site0", "007", "a/b=c, 5%*{x}"]
DAYS = [1, 2, 3, 7, 8, 10, 15, 24]

ADDRESSES = [
    *["Rua das Acácias, 10"] * 6,
    *[
        "RUA DAS ACÁCIAS, 10",
        "\xa0Rua das Acácias, 10\n",
        "Rua das Acacias, 10",
        "R. das Acácias, 10",
    ],
    *[
        "Rua  das Acácias, nº 10",
        "Rua das Acácias, 101",
        "Av. Sol, 7",
        "Tv. Lua",
        "Rua 10 😀",
        "1",
        "a1",
        "1bc",
    ],
    *['Rua "A", 1\\2\r\nfundos', "", "  ", None],
]
NEIGHBORHOODS = [
    *["Centro, Cidade"] * 12,
    *[
        "CENTRO, Cidade\xa0",
        "Alto, Norte, São Brás",
        "Praia, São Brás",
        "São Brás",
        "Vale,",
        "",
        None,
    ],
]
CARD_TEXTS = {
    "price": [
        "R$\xa02.300",
        "R$ 1.250.000",
        "R$ 1.500,75",
        "R$ 5",
        "R$ 5 ou R$ 700",
        "R$ ８４０",
        "A combinar",
        "",
    ],
    "condominium": ["R$ 0", "+ R$ 90,50", "Condomínio  incluso ", "R$ 1..500", ""],
    "address": ["\tRua B, 2 ", "Rua Sem Número", ""],
    "neighborhood": ["Alto, São Brás\n", " "],
    "features": [
        *["1.200 m² 4 bancadas", "45,5\xa0m²\n2 ban\n1 vaga", "3 ban "],
        *[f"{2**63} m² {2**63} ban.", "2 Quartos", ""],
    ],
}


def write_edge_case_tables(output_dir: Path) -> str:
    rng = Random(7)
    listings = _listings(rng)
    tables = {
        "raw_listings": listings,
        "card_texts": _generate_readings(rng),
        **_generate_rerun_tables(rng, listings),
        **_generate_crawl_tables(rng),
        **_generate_config_tables(),
        **_generate_archive_tables(),
    }
    return write_tables(output_dir, tables)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def _duplicate_and_shuffle(rng: Random, rows: list[dict]) -> list[dict]:
    """Return the rows shuffled, with 10% of them duplicated and 15 extra copies of the first row."""
    with_duplicates = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 15
    return rng.sample(with_duplicates, len(with_duplicates))


def _listings(rng: Random) -> list[dict]:
    rows = []
    for _ in range(150):
        attributes = {
            "website": rng.choice(WEBSITES),
            "address": rng.choice(ADDRESSES),
            "neighborhood": rng.choice(NEIGHBORHOODS),
            "area": rng.choice([*range(60, 72), 60, 60, 60, 0, -3, 2**63 - 1, None]),
            "bedrooms": rng.choice([2, 2, 2, 2, 2, 1, -1, None]),
            "bathrooms": rng.choice([1, 2, None]),
            "garage": rng.choice([1, 2, None]),
        }
        base_price = rng.choice([1000.0, 1100.0, 1210.0, 1400.0, 2000.5])
        days = DAYS[1:-1] if attributes["website"] == "007" else DAYS
        for run_day in rng.choices(days, k=rng.randint(1, 9)):
            price = rng.choice(
                [
                    *[base_price] * 30,
                    *[base_price * 0.95] * 5,
                    9e5,
                    0.0,
                    -5.0,
                    NAN,
                    INFINITY,
                    None,
                ]
            )
            fee = rng.choice([*[300.0] * 12, 0.0, 125.5, -1.0, NAN, INFINITY, None])
            source_page = {
                "search_url": rng.choice("bBé"),
                "page_no": rng.choice([1, 2, 10]),
            }
            rows.append(
                listing(
                    len(rows),
                    run_day,
                    card_pos=len(rows) % 3,
                    price=price,
                    condominium=fee,
                    **attributes,
                    **source_page,
                )
            )
    rows.append(listing(len(rows), **dict.fromkeys(LISTING_COLUMNS)))
    rows.append(
        listing(len(rows), 5, **{**dict.fromkeys(LISTING_COLUMNS), "address": "\xa0"})
    )
    return _duplicate_and_shuffle(rng, rows)


def _generate_card_texts(rng: Random) -> dict[str, str | None]:
    return {
        field: rng.choice([*[DEFAULT_CARD[field]] * 8, *texts, None])
        for field, texts in CARD_TEXTS.items()
    }


def _generate_readings(rng: Random) -> list[dict]:
    rows = [
        reading(
            card_id,
            rng.randint(1, 3),
            website=rng.choice(WEBSITES),
            page_no=rng.randint(1, 9),
            read_at=make_timestamp(2.5 * rng.randrange(120)),
            **{
                f"{field}_text": text
                for field, text in _generate_card_texts(rng).items()
            },
        )
        for card_id in range(240)
    ]
    return _duplicate_and_shuffle(rng, rows)


def _generate_rerun_tables(rng: Random, listings: list[dict]) -> dict[str, list[dict]]:
    entries = [
        *[(1, "ok", 9), (1, "ok", 9), (1, "ok", None), (1, "failed", 20)],
        *[
            (2, "OK", 1),
            (3, "running", None),
            (4, "ok", None),
            (7, "ok", 5),
            (7, "ok", 1),
            (8, "ok", 1),
        ],
    ]
    reruns = [
        {
            "rerun_id": rerun_id,
            "website": "site0",
            "run_date": day(run_day),
            "outcome": outcome,
            "finished_at": minutes and make_timestamp(minutes),
        }
        for rerun_id, (run_day, outcome, minutes) in enumerate(entries)
    ]
    site_listings = [row for row in listings if row["website"] == "site0"]
    rerun_listings = [
        {**row, "rerun_id": rerun_id}
        for rerun_id in [*range(9), 99]
        for row in rng.choices(site_listings, k=40)
    ]
    return {"reruns": reruns, "rerun_listings": rerun_listings}


def _generate_crawl_tables(rng: Random) -> dict[str, list[dict]]:
    # Page 1 of the second search has the same URL as page 2 of the first search.
    templates = [
        "x/a{}.html",
        "x/a-pagina-2{}.html",
        "x/b.html/c{}.html?o=1",
        "x/d{}",
        "x/stray{}.html",
    ]
    searches = [
        {"website": site, "search_url": url.format("")}
        for site in WEBSITES
        for url in templates[:-1]
    ]
    searches += [
        searches[0],
        {**searches[0], "search_url": "never"},
        {**searches[0], "website": "idle"},
    ]
    page_suffixes = [
        "",
        "",
        "-pagina-2",
        "-pagina-3",
        "-pagina-4",
        "-pagina-1",
        "-pagina-02",
    ]
    captures = []
    for website in WEBSITES:
        for run_day in (1, 2, 3):
            result_counts = (
                [0, 20, 21, 61, 61, "1.234"]
                if run_day > 1
                else [41, "Nenhum", None, 2**63]
            )
            for url in (
                template.format(suffix)
                for template in templates
                for suffix in rng.sample(page_suffixes, 4)
            ):
                cards = rng.choice(
                    [
                        [card_html()],
                        [card_html(**_generate_card_texts(rng)) for _ in range(3)],
                        [],
                    ]
                )
                html = page_html(rng.choice(result_counts), *cards)
                if website == "007" and run_day > 1:
                    html = html.replace("geYYII", "newPrice").replace(
                        "iboaIF", "newFee" if run_day == 3 else "iboaIF"
                    )
                if run_day == 1:
                    html = rng.choice([html, html, html, html[:400], "", None])
                timestamps = {
                    "fetched_at": make_timestamp(10 * rng.randrange(3)),
                    "stored_at": make_timestamp(10 * rng.randint(5, 9)),
                }
                captures.append(
                    make_capture(
                        len(captures),
                        html,
                        on=run_day,
                        website=website,
                        url=url,
                        **timestamps,
                    )
                )
    captures.append(make_capture(len(captures), page_html(0), on=4))
    captures.append(make_capture(len(captures), None, on=5))
    return {
        "searches": searches,
        "page_captures": _duplicate_and_shuffle(rng, captures),
    }


def _generate_config_tables() -> dict[str, list[dict]]:
    changes = [
        ("007", "price", 2, "wrong"),
        ("007", "price", 2, "newPrice  Price-sc-12dh9kl-3"),
        ("007", "photo", 1, "unknown"),
        ("site0", "card", 30, "future"),
        ("SITE0", "card", 1, "other"),
    ]
    features = [
        ("area", r"([0-9]+)[ \xA0]*m²", None),
        ("bathrooms", r"([0-9]+) *ban[^\n]", 1),
    ]
    pages = [
        None,
        "<p>no items",
        "<H1>A<br>B</H1><UL><LI><A>one &amp; <b>two</A><li class=ad>no link</UL><div class='AD'>x",
        "<!-- <li> --><script>'<li>'</script><li><a></a><li><span><a>cut",
    ]
    return {
        "selectors": [
            {"field_name": name, "class_list": classes}
            for name, classes in DEFAULT_SELECTORS.items()
        ],
        "selector_changes": [
            {
                "change_id": change_id,
                "website": site,
                "field_name": field,
                "valid_from": day(start_day),
                "class_list": classes,
            }
            for change_id, (site, field, start_day, classes) in enumerate(changes)
        ],
        "feature_patterns": [
            dict(zip(["feature_name", "regex", "default_value"], entry))
            for entry in features
        ],
        "pages": [
            {"page_id": page_id, "html": html} for page_id, html in enumerate(pages)
        ],
    }


def _generate_archive_tables() -> dict[str, list[dict]]:
    columns = {name: [value, value] for name, value in DEFAULT_LISTING.items()}
    partial_columns = {"bedrooms": [NAN, 1e30], "price": [7, 8], "other": [1, 2]}
    valid_parquet = parquet_bytes(columns)
    files = {
        "r/site0/2024-01-01/site0-2024-01-01.parquet": valid_parquet,
        "s/t/site0/2024-01-01/site0-2024-01-01.parquet": parquet_bytes(
            {**columns, "garage": [2.0, None]}
        ),
        "r/007/2024-01-02/007-2024-01-02.parquet": parquet_bytes(
            {**columns, "garage": [None, None], "area": [2.5, 3.0]}
        ),
        "r/a-b/2024-01-02/a-b-2024-01-02.parquet": parquet_bytes(partial_columns),
        "r/site0/2024-01-03/site0-2024-01-03.parquet": parquet_bytes({}),
        "r/site0/2024-01-04/site0-2024-01-04.parquet": valid_parquet[:-20],
        "r/site0/2024-01-05/site0-2024-01-05.parquet": b"",
        "r/site0/2024-02-30/site0-2024-02-30.parquet": valid_parquet,
        "r/site0/2024-01-06/site0-2024-01-07.parquet": valid_parquet,
        "r/site0/2024-01-08/Site0-2024-01-08.parquet": valid_parquet,
        "r/site0/2024-01-09/site0-2024-01-09.parquet.tmp": valid_parquet,
    }
    header = ",".join(LISTING_COLUMNS)
    csv_texts = [
        "",
        "\n",
        f'\r\n{header}\r\n1500.0,,"Rua ""A"", 1\r\n\r\nfundos", C\\ ,70,2.0,-1,\r\n\r\n,,"",,,,,\r\n',
        f"{header}\n1,2,a,b,3,4,5\n1,2,a,b,3,4,5,6,7\n \n1e3,2,a,b,3,4,5,6\n1,2,a,b,3.5,4,5,6\n1, 2,a,b,3,4,5,6",
        f'{header}\n1,2,a,b,{2**63},4,5,6\n"1",2,a,b,{2**63 - 1}.00,4,5,6\n1.,2,a,b,3,4,5,6\n""\n',
    ]
    return {
        "snapshot_files": [
            {"file_path": path, "file_bytes": content}
            for path, content in files.items()
        ],
        "csv_exports": [
            {"file_path": f"{i}.csv", "csv_text": text}
            for i, text in enumerate(csv_texts)
        ],
    }
