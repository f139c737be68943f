"""Score a single page's candidate selectors for the title, the cards and the card fields.

Each text node is read once and element scores are computed from prefix sums, so runtime and output size are linear
in page size, regardless of nesting depth. Elements with the same class list share a selector.
"""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from rentlake.functions.markup import Page, class_list, decode_entities
from rentlake.models.wording import TokenModel
from rentlake.schemas import CARD_FIELDS
from rentlake.spec import FULL_RESULT_COUNT_RULE

_STRIKETHROUGH_TAGS = frozenset(["<s>", "<del>", "<strike>"])
_MIN_CARD_COVERAGE = 0.6
_MAX_COUNT_DIGITS = 18
_ANY_NUMBER_SCORE = 0.1


class Vote(NamedTuple):
    """A selector's `score` for a role, with the number of `elements` evaluated and how many match (`fitting`)."""

    field_name: str
    class_list: str
    elements: int
    fitting: float
    score: float
    position: int


def compute_page_votes(
    page: Page, token_model: TokenModel, page_size: int
) -> list[Vote]:
    """Return the page's selector votes for the card, the fields inside the cards and the title above them."""
    selectors = {
        start: sel
        for markers, starts in page.starts.items()
        if (sel := class_list(markers))
        for start in starts
    }
    starts = sorted(selectors)
    match_probs, posteriors = _score_fields(page, starts, token_model)
    scores = (match_probs + posteriors) / 2
    inner_scores, inner_posteriors = np.hsplit(
        _max_over_descendants(page, starts, np.hstack([scores, posteriors])), 2
    )
    card_votes = {
        vote.class_list: vote
        for vote in _compute_card_votes(starts, selectors, inner_scores)
    }
    if not card_votes:
        return []
    card_scores = {selector: vote.score for selector, vote in card_votes.items()}
    cards = page.find(
        strip_modifier_classes(max(card_scores, key=card_scores.get), card_scores)
    )
    # An element that contains one field is a wrapper, so penalize it as a candidate for the other fields.
    wrapper_probs = (inner_posteriors[:, None, :] * (1 - np.eye(len(CARD_FIELDS)))).max(
        axis=2
    )
    return [
        *card_votes.values(),
        *_compute_field_votes(
            page, starts, selectors, cards, match_probs, scores * (1 - wrapper_probs**2)
        ),
        *_compute_title_votes(page, starts, selectors, cards, page_size),
    ]


def strip_modifier_classes(selector: str, scores: Mapping[str, float]) -> str:
    """Return the smallest subset of the selector's classes that scores well for the same role on its own.

    The remaining classes are modifiers that only highlight certain listings.
    """
    classes = set(selector.split(" "))
    subsets = [
        other
        for other in scores
        if set(other.split(" ")) <= classes and scores[other] > scores[selector] / 4
    ]
    return min(subsets, key=lambda other: (other.count(" "), other), default=selector)


def _score_fields(
    page: Page, starts: list[int], token_model: TokenModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the match probability and the posterior for each element and field. Both are 0 for blank elements.

    The match probability compares a field against unrelated text only; the posterior also includes the other fields.
    """
    node_log_probs = np.zeros((len(page.parts) + 1, len(CARD_FIELDS) + 1))
    for position, text in enumerate(page.parts):
        if text and not text.isspace():
            node_log_probs[position + 1] = token_model.of_text(decode_entities(text))
    for markers, tag_starts in page.starts.items():
        if markers & _STRIKETHROUGH_TAGS:
            node_log_probs[np.add(tag_starts, 1)] += 2 * token_model.unrelated_word
    prefix_sums = node_log_probs.cumsum(axis=0)
    log_probs = (
        prefix_sums[[page.ends[start] for start in starts]] - prefix_sums[starts]
    )
    has_text = log_probs.any(axis=1, keepdims=True)
    likelihoods = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
    match_probs = (
        has_text * (1 + np.tanh((log_probs[:, :-1] - log_probs[:, -1:]) / 2)) / 2
    )
    return match_probs, has_text * likelihoods[:, :-1] / likelihoods.sum(
        axis=1, keepdims=True
    )


def _max_over_descendants(
    page: Page, starts: list[int], values: np.ndarray
) -> np.ndarray:
    """Return the column-wise maximum of `values` over each element's descendants."""
    parents, stack = [], [len(starts)]
    for element, start in enumerate(starts):
        while len(stack) > 1 and page.ends[starts[stack[-1]]] <= start:
            stack.pop()
        parents.append(stack[-1])
        stack.append(element)
    max_values = np.zeros((len(starts) + 1, values.shape[1]))
    for element, parent in reversed(list(enumerate(parents))):
        max_values[parent] = np.maximum(
            max_values[parent], np.maximum(max_values[element], values[element])
        )
    return max_values[:-1]


def _compute_card_votes(
    starts: list[int], selectors: dict[int, str], inner_scores: np.ndarray
) -> Iterator[Vote]:
    """Yield card votes, favoring the selector with the most elements that contain text for every field."""
    coverage_by_selector = defaultdict(dict)
    for start, coverage in zip(starts, inner_scores.mean(axis=1).tolist()):
        coverage_by_selector[selectors[start]][start] = coverage
    for selector, coverages in coverage_by_selector.items():
        if (total := sum(coverages.values())) >= _MIN_CARD_COVERAGE * len(coverages):
            yield Vote(
                "card",
                selector,
                len(coverages),
                total,
                sum(x**6 for x in coverages.values()),
                min(coverages),
            )


def _compute_field_votes(
    page: Page,
    starts: list[int],
    selectors: dict[int, str],
    cards: list[int],
    match_probs: np.ndarray,
    scores: np.ndarray,
) -> Iterator[Vote]:
    """Yield field votes, down-weighting selectors that repeat within a card.

    A field occurs once per card, so a repeated selector either matches parts of one field or wraps different fields.
    """
    elements_by_selector = defaultdict(dict)
    for element, start in enumerate(starts):
        card = bisect_left(cards, start) - 1
        if card >= 0 and start < page.ends[cards[card]]:
            elements_by_selector[selectors[start]][element] = card
    for selector, card_by_element in elements_by_selector.items():
        elements, counts_by_card = list(card_by_element), Counter(
            card_by_element.values()
        )
        weights = np.array(
            [counts_by_card[card] ** -2.0 for card in card_by_element.values()]
        )
        non_blank_count = int(match_probs[elements].any(axis=1).sum())
        for field, matches, score in zip(
            CARD_FIELDS, match_probs[elements].sum(axis=0), weights @ scores[elements]
        ):
            yield Vote(
                field, selector, non_blank_count, matches, score, starts[elements[0]]
            )


def _compute_title_votes(
    page: Page,
    starts: list[int],
    selectors: dict[int, str],
    cards: list[int],
    page_size: int,
) -> Iterator[Vote]:
    """Yield title votes, favoring unique selectors above the cards with a number consistent with the card count."""
    header_starts = [start for start in starts if page.ends[start] < cards[0]]
    texts = [decode_entities(text) for text in page.parts[: cards[0]]]
    header_text = "".join(texts)
    offsets = [0, *accumulate(map(len, texts))]
    digit_pos = [match.start() for match in re.finditer("[0-9]", header_text)]
    selector_counts = Counter(selectors.values())
    count_pattern = re.compile(FULL_RESULT_COUNT_RULE.pattern)
    for selector, start in {
        selectors[start]: start for start in reversed(header_starts)
    }.items():
        first = bisect_left(digit_pos, offsets[start])
        end = offsets[page.ends[start]]
        if first == len(digit_pos) or digit_pos[first] >= end:
            yield Vote("title", selector, 1, 0.0, 0.0, start)
            continue
        count_match = count_pattern.match(
            header_text,
            digit_pos[first],
            min(end, digit_pos[first] + _MAX_COUNT_DIGITS),
        )
        result_count = int(count_match[1].replace(".", ""))
        consistency = (result_count >= min(len(cards), page_size)) + (
            result_count % page_size == len(cards)
        )
        yield Vote(
            "title",
            selector,
            1,
            1.0,
            (_ANY_NUMBER_SCORE + consistency) / selector_counts[selector],
            start,
        )
