"""Deduplicate substrings across a corpus, using prefix doubling to find repeated word windows.

A window can only be repeated if both of its halves are. The first level compares all windows at a short length.
Each subsequent level compares only pairs of adjacent repeated windows, until none remain. As in the algorithm of
Karp, Miller and Rosenberg (1972), equal windows get the same "name" (here a hash) at each level, and a window's
hash is derived from those of its two halves. The text is only needed for the first level and for removing spans.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.llm.arrays import (
    to_binary_array,
    split_batch_by_weight,
    lookup_sorted,
    flatten_bytes,
    hash_windows,
    hash_words,
    to_list_array,
    factorize,
    numbers,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
    split_words,
    iter_text_blocks,
)
from rentlake.llm.corpus import compute_num_partitions, select_document_texts
from rentlake.llm.joins import bloom_filter_join
from rentlake.llm.windows import PACKED_WINDOWS_SCHEMA, WindowPartitioner, Windows
from rentlake.operators.sizing import repartition_small_scan
from rentlake.scratch import ScratchTables

_SPANS = "array<struct<start: bigint, end: bigint>>"
_REPEATS_SCHEMA = (
    f"doc_id bigint, n_windows bigint, starts binary, names binary, spans {_SPANS}"
)
_RESULT_SCHEMA = f"doc_id bigint, n_words bigint, removed {_SPANS}, n_removed bigint, kept_text string, longest_repeat bigint"
_MIN_WINDOW_LENGTH = 8
_BYTES_PER_WORD = 6
_WINDOWS_PER_BLOCK = 400_000
_HOT_WINDOW_THRESHOLD = 8


@dataclass(frozen=True)
class ShuffleSizes:
    """Shuffle sizing: the target number of windows a task compares at once, and its maximum number of output groups."""

    windows_per_part: int = 1_000_000
    max_parcels: int = 10_000


def deduplicate_substrings(
    documents: DataFrame,
    window: int = 20,
    max_length: int | None = None,
    sizes: ShuffleSizes = ShuffleSizes(),
) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs earlier, ordered by `doc_id`, then position.

    Words are split on ASCII whitespace. All windows are evaluated against the original input, so the first
    occurrence of a passage is kept. Returns one row per document with `n_words`, the `removed` word spans
    (zero-based, end exclusive), `n_removed`, the space-joined `kept_text`, and `longest_repeat`: the window length
    of the last level at which the document has a repeat, or 0 if that is below `window`. Doubling stops at
    `max_length`, if given. Levels beyond `window` only affect `longest_repeat`.

    Windows are considered equal if their 64-bit hashes and those of their first halves match. Nothing is removed
    from null, empty or short texts, long texts are not truncated, and repeats within a single text also count. Rows
    with a null id are dropped, rows are deduplicated by id, other columns are ignored, and empty input returns no rows.
    """
    if window < 1 or (max_length is not None and max_length < window):
        raise ValueError(
            "Expected a positive window, and a max_length that is not below it."
        )
    texts_df = repartition_small_scan(select_document_texts(documents))
    joined_df = bloom_filter_join(
        texts_df, _find_repeats(texts_df, window, max_length, sizes), "doc_id", "left"
    )
    filled_df = joined_df.na.fill({"longest_repeat": 0}).withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    return filled_df.mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _find_repeats(
    texts_df: DataFrame, window: int, max_length: int | None, sizes: ShuffleSizes
) -> DataFrame:
    """Return `longest_repeat` and the `removed` spans for each document that contains a repeated window."""
    scratch, length = ScratchTables(texts_df.sparkSession), _initial_window_length(
        window
    )

    def find_level_repeats(
        source_df: DataFrame, generate_windows: Callable, n_windows: float, length: int
    ) -> DataFrame:
        n_partitions = compute_num_partitions(
            texts_df.sparkSession, n_windows, sizes.windows_per_part
        )
        by_content, by_doc = (
            WindowPartitioner(key_fn, n_partitions, sizes.max_parcels)
            for key_fn in (_content_key, _document_key)
        )
        packed_df = source_df.mapInArrow(
            lambda batches: map(
                by_content.send, map(_premark_hot_duplicates, generate_windows(batches))
            ),
            PACKED_WINDOWS_SCHEMA,
        )
        matched_df = by_content.deliver(
            packed_df,
            lambda windows: by_doc.send(_filter_repeated_windows(windows)),
            PACKED_WINDOWS_SCHEMA,
        )
        repeats_df = by_doc.deliver(
            matched_df, partial(_group_by_document, length), _REPEATS_SCHEMA
        )
        return repeats_df.withColumns(
            {
                "length": F.lit(length),
                "spans": F.when(F.lit(length == window), F.col("spans")),
            }
        )

    n_bytes = texts_df.select(F.sum(F.octet_length("text"))).first()[0] or 0
    levels_df = scratch.store(
        find_level_repeats(
            texts_df,
            partial(_generate_windows, length),
            n_bytes / _BYTES_PER_WORD,
            length,
        )
    )
    while (
        n_repeated := levels_df.select(F.sum("n_windows")).first()[0]
    ) and 2 * length <= (max_length or 2 * length):
        latest_df = levels_df.filter(F.col("length") == length).drop("spans")
        doubled_df = find_level_repeats(
            latest_df,
            partial(_double_windows, length, 2 * length == window),
            n_repeated,
            2 * length,
        )
        # Carry forward only the results of completed levels so that their windows can be freed.
        completed_df = levels_df.filter(F.col("length") >= window).select(
            "doc_id", "length", "spans"
        )
        previous_df = levels_df
        levels_df = scratch.store(
            doubled_df.unionByName(completed_df, allowMissingColumns=True)
        )
        scratch.free(previous_df)
        length *= 2
    grouped = levels_df.filter(F.col("length") >= window).groupBy("doc_id")
    longest_repeat = F.max("length").cast("bigint")
    removed_spans = F.first("spans", ignorenulls=True)
    result_df = scratch.store(
        grouped.agg(
            longest_repeat.alias("longest_repeat"), removed_spans.alias("removed")
        )
    )
    scratch.free(levels_df)
    return result_df


def _initial_window_length(window: int) -> int:
    """Return the shortest length that doubles up to `window` and is still long enough to be mostly unique in prose."""
    return (
        _initial_window_length(window // 2)
        if window % 2 == 0 and window // 2 >= _MIN_WINDOW_LENGTH
        else window
    )


def _generate_windows(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Windows]:
    for block in iter_text_blocks(batches, _WINDOWS_PER_BLOCK * _BYTES_PER_WORD):
        words = split_words(block["text"])
        window_counts = np.maximum(np.diff(words.offsets) - length + 1, 0)
        starts = concat_ranges(0, window_counts)
        hashes = hash_windows(
            hash_words(words.values),
            starts + np.repeat(words.offsets[:-1], window_counts),
            length,
        )
        doc_ids = np.repeat(block["doc_id"].to_numpy(), window_counts)
        yield Windows(
            doc_ids, starts.astype(np.int32), np.zeros(len(hashes), bool), hashes
        )


def _double_windows(
    length: int, with_halves: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[Windows]:
    """Concatenate each repeated window of `length` words with the repeated window that immediately follows it."""
    for batch in batches:
        for block in split_batch_by_weight(
            batch, batch["n_windows"].to_numpy(), _WINDOWS_PER_BLOCK
        ):
            doc_ids, window_counts = numbers(block, "doc_id", "n_windows")
            starts = flatten_bytes(block["starts"])[0].view("<i4")
            hashes = flatten_bytes(block["names"])[0].view("<u8")
            doc_indices = np.repeat(np.arange(len(block)), window_counts)
            positions = doc_indices << 32 | starts
            has_next, next_indices = lookup_sorted(positions, positions + length)
            half_hashes = hashes[has_next]
            doubled_hashes = splitmix64(splitmix64(half_hashes) + hashes[next_indices])
            is_duplicate = np.zeros(len(half_hashes), bool)
            yield Windows(
                doc_ids[doc_indices[has_next]],
                starts[has_next],
                is_duplicate,
                doubled_hashes,
                half_hashes if with_halves else None,
            )


def _premark_hot_duplicates(windows: Windows) -> Windows:
    """Set the `later` flag on all but the first two occurrences of each hot window in this block.

    Only those two need to be shuffled by content to establish that the window is repeated. This limits skew:
    however frequent a window is, each block sends only a few of its occurrences to the same task.
    """
    duplicate_indices = _find_frequent_windows(windows, _HOT_WINDOW_THRESHOLD)
    for _ in range(2):
        duplicate_indices = duplicate_indices[
            ~_is_first_occurrence(windows.take(duplicate_indices))
        ]
    windows.later[duplicate_indices] = True
    return windows


def _content_key(windows: Windows) -> np.ndarray:
    keys = windows.name.copy()
    known_duplicates = windows.take(np.flatnonzero(windows.later))
    keys[windows.later] = splitmix64(
        _document_key(known_duplicates) + known_duplicates.start.astype(np.uint64)
    )
    return keys


def _document_key(windows: Windows) -> np.ndarray:
    return splitmix64(windows.doc_id.view(np.uint64))


def _filter_repeated_windows(windows: Windows) -> Windows:
    is_repeated = windows.later.copy()
    matched_indices = _find_frequent_windows(windows, 2)
    is_repeated[matched_indices] = True
    windows.later[
        matched_indices[~_is_first_occurrence(windows.take(matched_indices))]
    ] = True
    return windows._replace(half=None).take(np.flatnonzero(is_repeated))


def _group_by_document(length: int, windows: Windows) -> pa.RecordBatch:
    """Return one row per document with its sorted repeated windows and the merged spans of those flagged `later`."""
    doc_indices, doc_ids = factorize(windows.doc_id)
    positions = doc_indices << 32 | windows.start
    order = np.argsort(positions)
    window_counts = np.bincount(doc_indices)
    dup_positions = positions[order[windows.later[order]]]
    has_gap = np.diff(dup_positions) > length
    first_starts = np.append(dup_positions[:1], dup_positions[1:][has_gap])
    last_starts = np.append(dup_positions[:-1][has_gap], dup_positions[-1:])
    spans = pa.StructArray.from_arrays(
        [first_starts & 0xFFFFFFFF, (last_starts & 0xFFFFFFFF) + length],
        ["start", "end"],
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_windows": window_counts,
            "starts": to_binary_array(
                windows.start[order], sizes_to_offsets(window_counts)
            ),
            "names": to_binary_array(
                windows.name[order], sizes_to_offsets(window_counts)
            ),
            "spans": to_list_array(
                spans, np.searchsorted(first_starts >> 32, np.arange(len(doc_ids) + 1))
            ),
        }
    )


def _find_frequent_windows(windows: Windows, min_count: int) -> np.ndarray:
    """Return the row indices of windows that occur at least `min_count` times, with equal windows adjacent.

    A plain sort is much faster than an argsort, so each sort key packs most of the hash above the row index.
    """
    row_bits = np.uint64(len(windows.name).bit_length())
    packed_keys = np.sort(
        windows.name << row_bits | np.arange(len(windows.name), dtype=np.uint64)
    )
    run_lengths = np.diff(run_offsets(packed_keys >> row_bits))
    row_indices = (
        packed_keys[np.repeat(run_lengths >= min_count, run_lengths)]
        & ((1 << row_bits) - 1)
    ).view(np.int64)
    hash_columns = [column[row_indices] for column in windows.contents]
    if len(run_offsets(*hash_columns)) - 1 == np.count_nonzero(
        run_lengths >= min_count
    ):
        return row_indices
    # Distinct windows collided on the truncated hash, so fall back to sorting by the full hashes.
    order = np.lexsort(hash_columns)
    run_lengths = np.diff(run_offsets(*(column[order] for column in hash_columns)))
    return row_indices[order[np.repeat(run_lengths >= min_count, run_lengths)]]


def _is_first_occurrence(windows: Windows) -> np.ndarray:
    """Return a mask of the earliest window, by `doc_id` and `start`, in each run of adjacent equal windows."""
    offsets = run_offsets(*windows.contents)
    is_first = np.ones(len(windows.name), bool)
    for values in (windows.doc_id, windows.start):
        candidates = np.where(is_first, values, np.iinfo(values.dtype).max)
        is_first &= values == np.repeat(
            np.minimum.reduceat(candidates, offsets[:-1]), np.diff(offsets)
        )
    return is_first


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = split_words(block["text"])
        doc_indices = pc.list_parent_indices(block["removed"]).to_numpy()
        starts, ends = (
            field.to_numpy() for field in block["removed"].flatten().flatten()
        )
        is_kept = np.ones(len(words.values), bool)
        is_kept[concat_ranges(words.offsets[doc_indices] + starts, ends - starts)] = (
            False
        )
        kept_offsets = sizes_to_offsets(is_kept)[words.offsets]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": np.diff(words.offsets),
                "removed": block["removed"],
                "n_removed": np.diff(words.offsets - kept_offsets),
                "kept_text": pc.binary_join(
                    to_list_array(words.values.filter(is_kept), kept_offsets), " "
                ),
                "longest_repeat": block["longest_repeat"],
            }
        )
