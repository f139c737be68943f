"""NumPy and Arrow helpers for executor-side processing.

Ragged arrays are stored as one flat array plus `offsets`: row i is `flat[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

TEXT_BLOCK_BYTES = 2 * 1024 * 1024

_ROW_BYTES = 16
_LONG_WORD_BYTES = 128
_NOT_WHITE_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """A flat array of words from multiple texts, with offsets marking the text boundaries."""

    values: pa.StringArray
    offsets: np.ndarray


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TEXT_BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of rows with about `target_bytes` of `text` each, to bound task memory. Texts are never split."""
    for batch in batches:
        yield from split_batch_by_weight(
            batch, pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, target_bytes
        )


def split_batch_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray, target_weight: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into consecutive slices whose row weights sum to about `target_weight`."""
    for start, end in pairwise(
        run_offsets(sizes_to_offsets(weights)[:-1] // target_weight)
    ):
        yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, which must not contain nulls."""
    large_binary = values.cast(pa.large_binary())
    _, offset_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary array holding the raw bytes of each row."""
    byte_offsets = pa.array(offsets * flat.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(flat).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def split_words(texts: pa.Array, is_word_byte: np.ndarray = _NOT_WHITE_SPACE) -> Words:
    """Split texts into runs of the bytes allowed by a 256-entry lookup table (default: all but ASCII whitespace)."""
    data, offsets = flatten_bytes(texts)
    in_word = np.frombuffer(data.tobytes().translate(is_word_byte.tobytes()), bool)
    after_boundary = np.append(True, ~in_word)
    after_boundary[offsets] = True
    is_word_start = in_word & after_boundary[:-1]
    word_bytes = data[in_word]
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    words = to_binary_array(word_bytes, word_offsets).view(pa.string())
    return Words(words, np.searchsorted(np.flatnonzero(is_word_start), offsets))


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Compute a 64-bit hash of each word, vectorized in 8-byte chunks. The rare long words are hashed individually."""
    data, offsets = flatten_bytes(words)
    chunk_at_offset = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_chunks(
        states: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - sizes, 0)).view(np.uint64)
        states = splitmix64(states + (chunk_at_offset[starts] << excess_bits))
        if len(pending := np.flatnonzero(sizes > 8)):
            states[pending] = hash_chunks(
                states[pending], starts[pending] + 8, sizes[pending] - 8
            )
        return states

    lengths = np.diff(offsets)
    hashes = hash_chunks(
        lengths.view(np.uint64) * _GOLDEN_GAMMA,
        offsets[:-1],
        np.minimum(lengths, _LONG_WORD_BYTES),
    )
    for word_index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            data[offsets[word_index] : offsets[word_index + 1]]
        )
    return hashes


def hash_windows(word_hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of the n-gram of `width` words at each start. Each position has its own odd multiplier."""
    sums = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for position, multiplier in enumerate(
        splitmix64(np.arange(width, dtype=np.uint64)) | np.uint64(1)
    ):
        sums += word_hashes[position : position + len(sums)] * multiplier
    return splitmix64(sums[starts])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijective bit mixer on unsigned 64-bit integers."""
    mixed = values + _GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values, returning the integer codes and the unique values in order of first appearance."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def lookup_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search `sorted_keys`, returning a mask of the queries found and their positions in the keys."""
    positions = np.searchsorted(sorted_keys, queries)
    found = positions < len(sorted_keys)
    found[found] = sorted_keys[positions[found]] == queries[found]
    return found, positions[found]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def numbers(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]
