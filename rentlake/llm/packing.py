"""Pack training examples into sequences under multiple limits using vector bin packing.

Each example consumes tokens, one segment, and loss tokens. A sequence is filled greedily with the example that fits and
has the largest dot product with the remaining capacity, with each dimension normalized by its limit (Panigrahy,
Talwar, Uyeda and Wieder, 2011). This pairs examples that are large in a dimension with ones that are small in it.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from rentlake.llm.arrays import (
    to_binary_array,
    numbers,
    sizes_to_offsets,
    iter_text_blocks,
)
from rentlake.llm.corpus import BroadcastModel, hash_partition_id, select_document_texts
from rentlake.llm.joins import broadcast_if_small
from rentlake.llm.running_totals import with_exclusive_running_total
from rentlake.llm.tokens import TOKENIZER_BLOCK_BYTES, Vocabulary
from rentlake.operators.sizing import repartition_small_scan
from rentlake.scratch import materialize

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, ids binary"
_ID_BYTES = 4


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1.")


def chunk_documents(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize documents and split oversized ones into the longest chunks that fit the sequence limits.

    For instruction data, `prompt` names a column whose tokens are prepended to `text` and excluded from the loss. Text
    tokens and the end token count toward the loss. Each chunk has `doc_id`, `start`, `length`, `loss_tokens` (always
    its trailing tokens), its document's `doc_tokens`, and its `ids` as little-endian unsigned 32-bit integers.

    A null text or prompt is treated as empty, so every document has at least the end token. Long documents produce
    multiple chunks. Rows with a null id are dropped, rows are deduplicated by id, and other columns are not read.
    Empty input returns no rows.
    """
    texts_df = select_document_texts(
        documents_df,
        F.coalesce(F.col(prompt) if prompt else F.lit(None), F.lit("")).alias("prompt"),
    )
    broadcast_vocabulary = BroadcastModel(documents_df.sparkSession, vocabulary)
    return repartition_small_scan(texts_df).mapInArrow(
        partial(_chunk_batches, broadcast_vocabulary, limits), _PIECE_SCHEMA
    )


def pack_examples(
    examples_df: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    keys: Sequence[str] = ("doc_id", "start"),
    pool_size: int = 8192,
) -> DataFrame:
    """Assign each example a `sequence_id`, consecutive from 0, and an `offset` within that sequence.

    Examples need `length` and `loss_tokens` (null is treated as 0), and `keys` that identify them and break ties. An
    example that exceeds a limit raises an error. Examples are hash-partitioned by key into pools of about `pool_size`,
    each packed by one task, so the result is independent of input partitioning. Duplicate rows are all packed. Other
    columns are passed through, and existing `sequence_id` and `offset` columns are replaced.
    """
    materialized_df = materialize(examples_df.drop("sequence_id", "offset"))
    pooled_df = materialized_df.select(
        F.struct("*").alias("example"),
        F.struct(*keys).alias("keys"),
        *(
            F.coalesce(F.col(name).cast("bigint"), F.lit(0)).alias(name)
            for name in ("length", "loss_tokens")
        ),
        hash_partition_id(
            max(math.ceil(materialized_df.count() / pool_size), 1), *keys
        ).alias("pool"),
    )
    schema = StructType([pooled_df.schema["example"], pooled_df.schema["pool"]])
    schema.add("sequence", LongType()).add("offset", LongType())
    packed_df = materialize(
        pooled_df.groupBy("pool").applyInArrow(
            lambda pool: _pack_pool(limits, pool), schema
        )
    )
    sequence_counts_df = materialize(
        packed_df.groupBy("pool").agg((F.max("sequence") + 1).alias("sequences"))
    )
    pool_offsets_df, _ = with_exclusive_running_total(
        sequence_counts_df, ["pool"], "sequences", "first"
    )
    joined_df = packed_df.join(broadcast_if_small(pool_offsets_df), "pool")
    return joined_df.select(
        "example.*", (F.col("first") + F.col("sequence")).alias("sequence_id"), "offset"
    )


def assemble_sequences(
    packed_df: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Combine packed chunks into one row per sequence, with padded `ids` and `segments` for attention and loss masks."""
    segment = F.struct("offset", "length", "loss_tokens", "doc_id", "start").alias(
        "segment"
    )
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct(segment, "ids"))).alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded_ids = F.rpad(
        ids, limits.tokens * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return grouped_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        F.col("pieces.segment").alias("segments"),
    )


def place_by_dot_product(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's sequence index and offset. Examples with equal demands are scored once and placed in order."""
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    demands = np.column_stack([lengths, np.ones_like(lengths), loss_tokens])
    if ((demands < 0) | (demands > capacity)).any():
        raise ValueError(f"An example does not fit {limits}. Cut it first.")
    shapes, shape_indices, pending_counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    queue = np.argsort(shape_indices, kind="stable")
    queue_ends = np.cumsum(pending_counts)
    shape_lengths = shapes[:, 0].copy()
    shape_loss_tokens = shapes[:, 2].copy()
    scaled_demands = shapes / capacity**2

    def find_best_shape(free_capacity: np.ndarray) -> int | None:
        cutoff = (
            np.searchsorted(shape_lengths, free_capacity[0], "right")
            if free_capacity[1]
            else 0
        )
        candidates = np.flatnonzero(
            (pending_counts[:cutoff] > 0)
            & (shape_loss_tokens[:cutoff] <= free_capacity[2])
        )
        return (
            candidates[np.argmax(scaled_demands[candidates] @ free_capacity)]
            if len(candidates)
            else None
        )

    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    sequence_id, free_capacity = 0, capacity
    for _ in range(len(lengths)):
        if (shape_idx := find_best_shape(free_capacity)) is None:
            sequence_id, free_capacity = sequence_id + 1, capacity
            shape_idx = find_best_shape(free_capacity)
        example_idx = queue[queue_ends[shape_idx] - pending_counts[shape_idx]]
        sequence_ids[example_idx], offsets[example_idx] = (
            sequence_id,
            limits.tokens - free_capacity[0],
        )
        pending_counts[shape_idx] -= 1
        free_capacity = free_capacity - shapes[shape_idx]
    return sequence_ids, offsets


def _pack_pool(limits: SequenceLimits, pool: pa.Table) -> pa.Table:
    pool = pool.sort_by("keys")
    sequence_ids, offsets = place_by_dot_product(
        *numbers(pool, "length", "loss_tokens"), limits
    )
    return pa.table(
        {
            "example": pool["example"],
            "pool": pool["pool"],
            "sequence": sequence_ids,
            "offset": offsets,
        }
    )


def _chunk_batches(
    vocabulary: BroadcastModel,
    limits: SequenceLimits,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = vocabulary.load().encoder()
    for block in iter_text_blocks(batches, TOKENIZER_BLOCK_BYTES):
        ids, offsets = encode(block["text"])
        prompt_ids, prompt_offsets = encode(block["prompt"])
        prompt_lengths = np.diff(prompt_offsets) - 1
        ids = np.insert(
            ids,
            np.repeat(offsets[:-1], prompt_lengths),
            np.delete(prompt_ids, prompt_offsets[1:] - 1),
        )
        doc_lengths = prompt_lengths + np.diff(offsets)
        doc_indices, starts, ends = _compute_chunk_boundaries(
            prompt_lengths, doc_lengths, limits
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_indices),
                "start": starts,
                "length": ends - starts,
                "loss_tokens": np.maximum(
                    ends - np.maximum(starts, prompt_lengths[doc_indices]), 0
                ),
                "doc_tokens": doc_lengths[doc_indices],
                "ids": to_binary_array(ids, sizes_to_offsets(ends - starts)),
            }
        )


def _compute_chunk_boundaries(
    prompt_lengths: np.ndarray, doc_lengths: np.ndarray, limits: SequenceLimits
) -> np.ndarray:
    """Return the document index, start and end of each chunk as a three-row array."""
    chunks = []
    for doc_idx, (prompt_length, doc_length) in enumerate(
        zip(prompt_lengths.tolist(), doc_lengths.tolist())
    ):
        start = 0
        while start < doc_length:
            end = min(
                doc_length,
                start + limits.tokens,
                max(start, prompt_length) + limits.loss_tokens,
            )
            chunks.append((doc_idx, start, end))
            start = end
    return np.array(chunks, np.int64).T
