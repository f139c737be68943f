"""Resolve the selectors in effect for each page, since websites occasionally rename their CSS classes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.operators.sizing import fits_broadcast


def get_selector(field: str) -> Column:
    """Return a field's selector from the map added by `with_selectors`, or null if it has none."""
    return F.try_element_at("selectors", F.lit(field))


def with_selectors(
    pages: DataFrame,
    defaults: Mapping[str, str],
    selector_changes: DataFrame | None = None,
) -> DataFrame:
    """Add `selectors`, a map from each field to the selector in effect for the row's website and run date.

    Uses the change with the latest `valid_from` on or before the run date, breaking ties by the highest
    `change_id`, and falls back to the default. Changes to fields without a default are ignored.
    """
    fields = list(defaults)
    effective_selectors = [F.lit(defaults[field]) for field in fields]
    df = pages
    if selector_changes is not None and fields:
        periods = _build_validity_periods(selector_changes, fields)
        join_conditions = [
            F.col("website") == F.col("changed_website"),
            F.col("run_date") >= F.col("valid_from"),
            F.col("valid_to").isNull() | (F.col("run_date") < F.col("valid_to")),
        ]
        df = pages.join(
            F.broadcast(periods) if fits_broadcast(selector_changes) else periods,
            join_conditions,
            "left",
        )
        effective_selectors = [
            F.coalesce(F.get("changed", index), default)
            for index, default in enumerate(effective_selectors)
        ]
    selectors = F.map_from_arrays(F.lit(fields), F.array(*effective_selectors)).cast(
        "map<string,string>"
    )
    return df.select(*pages.columns, selectors.alias("selectors"))


def _build_validity_periods(
    selector_changes: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return one row per website and validity period, forward-filling each field's latest selector."""
    latest_changes = [
        F.max_by("class_list", F.when(F.col("field_name") == field, F.col("change_id")))
        for field in fields
    ]
    daily_changes = selector_changes.groupBy("website", "valid_from").agg(
        F.array(*latest_changes).alias("entered")
    )
    window = Window.partitionBy("website").orderBy("valid_from")
    forward_filled = [
        F.last(F.get("entered", index), ignorenulls=True).over(window)
        for index in range(len(fields))
    ]
    return daily_changes.select(
        F.col("website").alias("changed_website"),
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
        F.array(*forward_filled).alias("changed"),
    )
