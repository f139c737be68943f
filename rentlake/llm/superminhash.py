"""Vectorized word shingling and SuperMinHash signatures (Ertl, 2017) for blocks of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentlake.llm.arrays import (
    hash_windows,
    hash_words,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    splitmix64,
    split_words,
)

_EMPTY_SLOT = np.iinfo(np.uint64).max


class ShingleSets(NamedTuple):
    """The sorted, distinct 64-bit shingle hashes of each text, stored as a flat array with per-text offsets."""

    elements: np.ndarray
    offsets: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Hash the distinct shingles of `shingle_size` words in each text, after ASCII lowercasing.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    # Pad short texts with a sentinel word hash.
    pad_counts = np.where(n_words > 0, np.maximum(shingle_size - n_words, 0), 0)
    word_hashes = np.insert(
        hash_words(words.values), np.repeat(words.offsets[1:], pad_counts), 0
    )
    shingle_counts = np.maximum(n_words + pad_counts - shingle_size + 1, 0)
    shingles = hash_windows(
        word_hashes,
        concat_ranges(sizes_to_offsets(n_words + pad_counts)[:-1], shingle_counts),
        shingle_size,
    )
    offsets = sizes_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_indices = run_offsets(shingles, offsets_to_row_indices(offsets))[:-1]
    return ShingleSets(
        shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
    )


def compute_signatures(shingle_sets: ShingleSets, n_slots: int) -> np.ndarray:
    """Return one signature of `n_slots` values per set.

    Two sets match in each slot with probability equal to their Jaccard similarity.

    Each element generates its own permutation of the slots and assigns the slot at rank j a candidate value of j
    plus a random fraction. No element is then the minimum of many slots, which gives lower variance than independent
    hashes. The Fisher-Yates steps are vectorized across all elements. A set stops early once all its slots are
    filled, since later ranks cannot lower a minimum. Large sets stop after the first step.
    """
    signatures = np.full((len(shingle_sets.offsets) - 1, n_slots), _EMPTY_SLOT)
    rng_states = splitmix64(shingle_sets.elements)
    set_indices = offsets_to_row_indices(shingle_sets.offsets)
    first_slots = _random_indices(rng_states, n_slots)
    is_active = _update_slots(signatures, set_indices, first_slots, 0, rng_states)

    rng_states = rng_states[is_active]
    set_indices = set_indices[is_active]
    first_slots = first_slots[is_active]
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(rng_states)
    )
    row_offsets = np.arange(len(rng_states)) * n_slots
    permutations[row_offsets + first_slots] = 0
    for rank in range(1, n_slots):
        if not len(rng_states):
            break
        rng_states = splitmix64(rng_states)
        swap_indices = row_offsets + rank + _random_indices(rng_states, n_slots - rank)
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[row_offsets + rank]
        is_active = _update_slots(signatures, set_indices, slots, rank, rng_states)
        rng_states = rng_states[is_active]
        set_indices = set_indices[is_active]
        row_offsets = row_offsets[is_active]
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH bucket key per set and band. Sets share a key if they match in every slot of that band."""
    keys = np.tile(
        splitmix64(np.arange(n_bands, dtype=np.uint64)), (len(signatures), 1)
    )
    for slot_values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = splitmix64(keys + slot_values)
    return keys


def _random_indices(rng_states: np.ndarray, n_choices: int) -> np.ndarray:
    return ((rng_states >> 32) * np.uint64(n_choices) >> 32).view(np.int64)


def _update_slots(
    signatures: np.ndarray,
    set_indices: np.ndarray,
    slots: np.ndarray,
    rank: int,
    rng_states: np.ndarray,
) -> np.ndarray:
    """Update the slot minimums in place and return a mask of the elements whose set still has an empty slot."""
    candidates = np.uint64(rank << 32) | rng_states & np.uint64(0xFFFFFFFF)
    np.minimum.at(
        signatures.reshape(-1), set_indices * signatures.shape[1] + slots, candidates
    )
    return (signatures.max(axis=1) == _EMPTY_SLOT)[set_indices]
