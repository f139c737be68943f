"""Optional cleaning steps applied to listings before they are written to the processed zone."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions.text import is_blank, collapse_whitespace, strip_text
from rentlake.operators.relational import aggregate_sorted
from rentlake.schemas import LISTING_COLUMNS, LISTING_TEXT_COLUMNS, SNAPSHOT_KEYS
from rentlake.scratch import materialize
from rentlake.session import limit_task_size


def trim_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim leading and trailing whitespace from the given string columns (all by default)."""
    return df.withColumns(
        {name: strip_text(name) for name in _string_columns(df, columns)}
    )


def blank_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace blank values with null in the given string columns (all by default)."""
    return df.withColumns(
        {
            name: F.when(~is_blank(name), F.col(name))
            for name in _string_columns(df, columns)
        }
    )


def drop_empty(
    df: DataFrame,
    how: Literal["any", "all"] = "all",
    subset: Sequence[str] | None = None,
) -> DataFrame:
    """Drop rows where any or all of the `subset` columns are null or blank. Values are not modified."""
    if how not in ("any", "all"):
        raise ValueError(f"how must be 'any' or 'all', not {how!r}.")
    columns = df.columns if subset is None else subset
    if not columns:
        return df
    string_cols = _string_columns(df, columns)
    non_empty_checks = [
        ~is_blank(name) if name in string_cols else F.col(name).isNotNull()
        for name in columns
    ]
    return df.filter(
        reduce(operator.and_ if how == "any" else operator.or_, non_empty_checks)
    )


def trim_listing_texts(listings: DataFrame) -> DataFrame:
    """Trim address and neighborhood, replacing blank values with null."""
    return blank_to_null(
        trim_strings(listings, LISTING_TEXT_COLUMNS), LISTING_TEXT_COLUMNS
    )


def drop_empty_listings(listings: DataFrame) -> DataFrame:
    """Drop rows where every listing column is null or blank."""
    return drop_empty(listings, "all", LISTING_COLUMNS)


def dedupe_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate listings within each snapshot, keeping the first occurrence and counting occurrences in `copies`.

    Duplicates match on all listing columns, ignoring differences in case and spacing. The result is materialized
    eagerly so that each task sorts only a small fraction of the rows.
    """
    normalized = {
        f"same_{name}": F.lower(collapse_whitespace(name))
        for name in LISTING_TEXT_COLUMNS
    }
    keys = [
        *SNAPSHOT_KEYS,
        *normalized,
        *(name for name in LISTING_COLUMNS if name not in LISTING_TEXT_COLUMNS),
    ]
    first_row = F.min(F.struct("page_no", "card_pos", "row_id", *LISTING_TEXT_COLUMNS))
    deduped = aggregate_sorted(
        listings.withColumns(normalized), keys, first=first_row, copies=F.count("*")
    )
    with limit_task_size(listings.sparkSession, listings.count()):
        return materialize(
            deduped.select("*", "first.*").select(
                "row_id", *SNAPSHOT_KEYS, *LISTING_COLUMNS, "copies"
            )
        )


def _string_columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    selected_df = df if columns is None else df.select(*columns)
    return [name for name, dtype in selected_df.dtypes if dtype == "string"]
