"""Byte-level prediction by partial matching (PPM) with static counts (Cleary and Witten, 1984; Moffat, 1990).

An n-gram is a byte and its preceding bytes, packed into one integer with the last byte least significant. Dropping the
lowest byte gives its context, and dropping the highest gives the n-gram of the next lower order.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rentlake.llm.arrays import lookup_sorted, flatten_bytes, run_offsets

MAX_ORDER = 6
# This byte never occurs in UTF-8, so it can safely pad the context before the start of a text.
_START_PADDING_BYTE = 0xFF
_ALPHABET_SIZE = 256


class _Level(NamedTuple):
    """Contexts of one length and counts of the bytes that follow them."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    # Per context, the total count of its successor bytes in the next shorter context, excluded there after an escape.
    excluded: np.ndarray


def byte_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram with `order` bytes of context per input byte, along with the text offsets."""
    data, offsets = flatten_bytes(texts)
    ngrams = data.astype(np.int64)
    shifted_bytes = data
    for lag in range(1, order + 1):
        shifted_bytes = np.roll(shifted_bytes, 1)
        shifted_bytes[offsets[offsets < len(data)]] = _START_PADDING_BYTE
        ngrams.view(np.uint8)[lag::8] = shifted_bytes
    return ngrams, offsets


class ContextTree:
    """Training contexts of all lengths up to `order`, stored as one sorted tree level per length."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_Level] = []
        for length in range(order + 1):
            truncated, inverse_indices = np.unique(
                _truncate_context(ngrams, length), return_inverse=True
            )
            level_counts = np.bincount(inverse_indices, counts)
            offsets = run_offsets(truncated >> 8)
            starts = offsets[:-1]
            lower_order_counts = self._counts_in_last_level(truncated)
            totals = np.add.reduceat(level_counts, starts)
            excluded = np.add.reduceat(lower_order_counts, starts)
            self._levels.append(
                _Level(
                    truncated,
                    level_counts,
                    truncated[starts] >> 8,
                    totals,
                    np.diff(offsets),
                    excluded,
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the arithmetic code length, in bits, of the last byte of each n-gram.

        Coding starts in the longest known context. If the byte is unseen there, an escape is coded with a count equal
        to the context's number of distinct successor bytes, and those bytes are excluded from the next shorter context.
        After the empty context, the model falls back to a uniform distribution over the remaining bytes.
        """
        probabilities = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self._levels))):
            truncated = _truncate_context(ngrams[pending], length)
            has_context, context_indices = lookup_sorted(level.contexts, truncated >> 8)
            is_seen, ngram_indices = lookup_sorted(level.grams, truncated[has_context])
            coded = pending[has_context]
            weights = level.distinct[context_indices].astype(float)
            weights[is_seen] = level.counts[ngram_indices]
            probabilities[coded] *= weights / (
                level.totals[context_indices]
                - excluded[coded]
                + level.distinct[context_indices]
            )
            excluded[coded] = level.excluded[context_indices]
            pending = np.delete(pending, np.flatnonzero(has_context)[is_seen])
        probabilities[pending] /= _ALPHABET_SIZE - excluded[pending]
        return -np.log2(probabilities)

    def _counts_in_last_level(self, ngrams: np.ndarray) -> np.ndarray:
        if not self._levels:
            return np.ones(len(ngrams))
        last_level = self._levels[-1]
        return last_level.counts[
            np.searchsorted(
                last_level.grams, _truncate_context(ngrams, len(self._levels) - 1)
            )
        ]


def _truncate_context(ngrams: np.ndarray, context_length: int) -> np.ndarray:
    return ngrams & ((1 << 8 * (context_length + 1)) - 1)
