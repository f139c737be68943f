"""Column names and types shared by all jobs."""

from collections.abc import Mapping

LISTING_TYPES = {
    "price": "double",
    "condominium": "double",
    "address": "string",
    "neighborhood": "string",
    "area": "bigint",
    "bedrooms": "bigint",
    "bathrooms": "bigint",
    "garage": "bigint",
}
LISTING_COLUMNS = list(LISTING_TYPES)
LISTING_TEXT_COLUMNS = ["address", "neighborhood"]

CARD_FIELDS = ["price", "condominium", "address", "neighborhood", "features"]
CARD_TEXT_COLUMNS = [f"{field}_text" for field in CARD_FIELDS]

SNAPSHOT_KEYS = ["website", "run_date"]
PAGE_KEYS = [*SNAPSHOT_KEYS, "url"]
SEARCH_KEYS = [*SNAPSHOT_KEYS, "search_url"]
CARD_POSITION_KEYS = [*SEARCH_KEYS, "page_no", "card_pos"]

# Listings have no ID, so offers are matched across days on a natural key: every attribute except rent and condo fee.
OFFER_KEYS = [
    "website",
    "address",
    "neighborhood",
    "area",
    "bedrooms",
    "bathrooms",
    "garage",
]


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to type names."""
    return ", ".join(f"{name} {type_name}" for name, type_name in column_types.items())


LISTING_SCHEMA = to_ddl(LISTING_TYPES)
SNAPSHOT_SCHEMA = "website string, run_date date"
_POSITION_SCHEMA = "search_url string, page_no bigint, card_pos int"
_CAPTURE_SCHEMA = f"capture_id bigint, {SNAPSHOT_SCHEMA}, url string, fetched_at timestamp, stored_at timestamp, html string"

TABLE_SCHEMAS = {
    "searches": "website string, search_url string",
    "page_captures": _CAPTURE_SCHEMA,
    "relaunch_captures": _CAPTURE_SCHEMA,
    "card_texts": (
        f"card_id bigint, {SNAPSHOT_SCHEMA}, {_POSITION_SCHEMA}, read_at timestamp, "
        + to_ddl(dict.fromkeys(CARD_TEXT_COLUMNS, "string"))
    ),
    "raw_listings": f"row_id bigint, {SNAPSHOT_SCHEMA}, {_POSITION_SCHEMA}, {LISTING_SCHEMA}",
    "reruns": f"rerun_id bigint, {SNAPSHOT_SCHEMA}, finished_at timestamp, outcome string",
    "rerun_listings": f"rerun_id bigint, {_POSITION_SCHEMA}, {LISTING_SCHEMA}",
    "snapshot_files": "file_path string, modified_at timestamp, file_bytes binary",
    "csv_exports": "file_path string, modified_at timestamp, csv_text string",
    "selectors": "field_name string, class_list string",
    "selector_changes": (
        "change_id bigint, website string, field_name string, valid_from date, class_list string"
    ),
    "feature_patterns": "feature_name string, regex string, default_value bigint",
    "pages": "page_id bigint, url string, html string",
}
