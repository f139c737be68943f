"""Detect broken selectors and suggest replacements."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.markup import Page, class_list, selector_marks
from rentlake.operators.pages import (
    get_latest_pages,
    filter_loaded_captures,
    map_html,
    materialize_parsed,
)
from rentlake.operators.relational import top_n_per_group
from rentlake.operators.selectors import get_selector, with_selectors
from rentlake.schemas import SNAPSHOT_KEYS

_PAGE_FIELDS = ("title", "card")


def selector_health(
    captures: DataFrame, selectors: Mapping[str, str], changes: DataFrame | None = None
) -> DataFrame:
    """Count the pages or cards `checked` and those where the field was `found`, per website, day and field.

    Title and card selectors are evaluated per page, and all others per card. A selector with a match rate
    below 50% is flagged as `broken`.
    """
    fields = list(selectors)

    def count_hits(page: Page, active_selectors: list) -> tuple:
        matches = {
            field: page.find(selector)
            for field, selector in zip(fields, active_selectors)
        }
        cards = matches.get("card", [])
        hits = [
            (
                (field, 1, int(bool(elements)))
                if field in _PAGE_FIELDS
                else (
                    field,
                    len(cards),
                    sum(page.first(elements, card) is not None for card in cards),
                )
            )
            for field, elements in matches.items()
        ]
        return (hits,)

    pages = map_html(
        with_selectors(filter_loaded_captures(captures), selectors, changes),
        count_hits,
        "hits array<struct<field_name string, checked bigint, found bigint>>",
        [get_selector(field) for field in fields],
    )
    totals = (
        get_latest_pages(pages)
        .select(*SNAPSHOT_KEYS, F.inline("hits"))
        .groupBy(*SNAPSHOT_KEYS, "field_name")
        .agg(F.sum("checked").alias("checked"), F.sum("found").alias("found"))
    )
    return materialize_parsed(totals).withColumn(
        "broken", 2 * F.col("found") < F.col("checked")
    )


def suggest_selectors(
    captures: DataFrame,
    selectors: Mapping[str, str],
    changes: DataFrame | None = None,
    top_n: int = 3,
) -> DataFrame:
    """Suggest replacement class lists for each selector that has no matches for a website and day.

    Site rebuilds tend to keep an element's first class and change the generated one next to it, so the
    candidates are the class lists of elements with that first class, ranked by frequency.
    """
    fields = list(selectors)

    def find_candidates(page: Page, active_selectors: list) -> tuple:
        candidates = [
            (
                field,
                class_list(element_keys),
                element_keys.issuperset(required_keys),
                len(elements),
            )
            for field, required_keys in zip(
                fields, map(selector_marks, active_selectors)
            )
            for element_keys, elements in page.starts.items()
            if required_keys and required_keys[0] in element_keys
        ]
        return (candidates,)

    pages = map_html(
        with_selectors(filter_loaded_captures(captures), selectors, changes),
        find_candidates,
        "candidates array<struct<field_name string, class_list string, matches boolean, elements bigint>>",
        [get_selector(field) for field in fields],
    )
    group_keys = [*SNAPSHOT_KEYS, "field_name"]
    candidates = get_latest_pages(pages).select(*SNAPSHOT_KEYS, F.inline("candidates"))
    counts = candidates.groupBy(*group_keys, "class_list", "matches").agg(
        F.sum("elements").alias("elements")
    )
    # Matching class lists sort first, so the top rows are enough to tell whether the selector still works.
    order_by = [F.desc("matches"), F.desc("elements"), "class_list"]
    top_candidates = top_n_per_group(
        materialize_parsed(counts), group_keys, order_by, top_n, "choice"
    )
    flagged = top_candidates.withColumn(
        "works", F.max("matches").over(Window.partitionBy(group_keys))
    )
    return flagged.filter(~F.col("works")).select(
        *group_keys, "choice", "class_list", "elements"
    )
