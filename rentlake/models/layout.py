"""Infer a website's selectors from its pages, with no prior knowledge of its class names.

A token model for the fields is trained on previously extracted cards. Using that model, each page votes on the
class lists for the card, each field and the title. Votes are aggregated per website and day, since layouts change
over time. The five fields are then assigned the five distinct class lists with the highest total score.

Inference only works for elements that have a class, and for fields whose text resembles that of the known cards.
"""

from dataclasses import replace
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.models.page_votes import compute_page_votes, strip_modifier_classes
from rentlake.models.wording import fit_token_model
from rentlake.operators.pages import (
    filter_loaded_captures,
    map_html,
    materialize_parsed,
)
from rentlake.operators.relational import top_n_per_group
from rentlake.plans.extraction import extract_listings
from rentlake.schemas import CARD_FIELDS, SNAPSHOT_KEYS, SNAPSHOT_SCHEMA
from rentlake.scratch import materialize
from rentlake.spec import DEFAULT_PAGING, DEFAULT_SPEC, Paging, Spec

_VOTES_SCHEMA = (
    "votes array<struct<field_name string, class_list string, elements bigint, fitting double, score double, "
    "position int>>"
)
_LAYOUT_COLUMNS = [*SNAPSHOT_KEYS, "field_name", "class_list", "elements", "confidence"]
_LAYOUT_SCHEMA = f"{SNAPSHOT_SCHEMA}, field_name string, class_list string, elements bigint, confidence double"


def learn_card_layout(
    captures: DataFrame,
    known_cards: DataFrame,
    paging: Paging = DEFAULT_PAGING,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Infer the `class_list` selector for each website, day and `field_name`.

    `elements` is the number of elements supporting the selector, and `confidence` is the fraction of them that
    match the field. Fields with no candidate reaching `min_confidence` are omitted.
    """
    token_model = fit_token_model(known_cards)
    pages = filter_loaded_captures(captures).select(*SNAPSHOT_KEYS, "html")
    votes = map_html(
        pages,
        lambda page, _: (compute_page_votes(page, token_model, paging.page_size),),
        _VOTES_SCHEMA,
    )
    totals = (
        votes.select(*SNAPSHOT_KEYS, F.inline("votes"))
        .groupBy(*SNAPSHOT_KEYS, "field_name", "class_list")
        .agg(
            F.sum("elements").alias("elements"),
            F.round(F.try_divide(F.sum("fitting"), F.sum("elements")), 6).alias(
                "confidence"
            ),
            # Round scores so that floating-point summation order cannot affect tie-breaking.
            F.round(F.sum("score"), 6).alias("score"),
            F.min("position").alias("position"),
        )
    )
    candidates = materialize_parsed(
        totals.filter((F.col("confidence") >= min_confidence) & (F.col("score") > 0))
    )
    # The other four fields can take at most four of a field's candidates, so only its top five are needed.
    order_by = [F.desc("score"), F.desc("position"), "class_list"]
    finalists = top_n_per_group(
        candidates, [*SNAPSHOT_KEYS, "field_name"], order_by, len(CARD_FIELDS)
    )
    return finalists.groupBy(SNAPSHOT_KEYS).applyInArrow(
        _assign_selectors, _LAYOUT_SCHEMA
    )


def extract_with_learned_layout(
    captures: DataFrame,
    searches: DataFrame,
    known_cards: DataFrame,
    spec: Spec = DEFAULT_SPEC,
) -> DataFrame:
    """Extract listings using only learned selectors. The selectors in `spec` are not used, even as a fallback."""
    changes = materialize(
        as_selector_changes(learn_card_layout(captures, known_cards, spec.paging))
    )
    return extract_listings(
        captures,
        searches,
        replace(spec, selectors=dict.fromkeys(spec.selectors)),
        changes,
    )


def as_selector_changes(layout: DataFrame) -> DataFrame:
    """Convert a learned layout to the `selector_changes` schema for use in extraction."""
    return layout.select(
        F.lit(0).cast("bigint").alias("change_id"),
        "website",
        "field_name",
        F.col("run_date").alias("valid_from"),
        "class_list",
    )


def _assign_selectors(finalists: pa.Table) -> pa.Table:
    """Pick one snapshot's best title and card selectors, and the distinct field selectors with the top total score."""
    candidates = {role: {} for role in ("title", "card", *CARD_FIELDS)}
    for row in finalists.sort_by("place").to_pylist():
        candidates[row["field_name"]][row["class_list"]] = row
    scores = {
        role: {sel: row["score"] for sel, row in rows.items()}
        for role, rows in candidates.items()
    }

    def total_score(selectors: tuple[str | None, ...]) -> float:
        pairs = [(field, sel) for field, sel in zip(CARD_FIELDS, selectors) if sel]
        return (
            sum(scores[field][sel] for field, sel in pairs)
            if len(set(filter(None, selectors))) == len(pairs)
            else -1
        )

    best = {role: next(iter(scores[role]), None) for role in ("title", "card")}
    best.update(
        zip(
            CARD_FIELDS,
            max(
                product(*([*scores[field], None] for field in CARD_FIELDS)),
                key=total_score,
            ),
        )
    )
    rows = [
        candidates[role][strip_modifier_classes(sel, scores[role])]
        for role, sel in best.items()
        if sel
    ]
    return pa.Table.from_pylist(rows, finalists.schema).select(_LAYOUT_COLUMNS)
