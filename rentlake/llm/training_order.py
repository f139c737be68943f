"""Write a corpus as binary shards of token sequences, pre-shuffled into training order.

Documents are terminated with the end-of-text token, concatenated in `doc_id` order and split into fixed-length
sequences. A keyed Feistel permutation assigns each sequence a slot, its position in the shuffled order. Each shard
stores a contiguous range of slots at a fixed stride, so readers can scan sequentially and seek directly to any slot.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    numbers,
    concat_ranges,
    run_offsets,
    iter_text_blocks,
)
from rentlake.llm.corpus import BroadcastModel, select_document_texts
from rentlake.llm.feistel import FeistelPermutation
from rentlake.llm.joins import broadcast_if_small
from rentlake.llm.running_totals import with_exclusive_running_total
from rentlake.llm.tokens import TOKENIZER_BLOCK_BYTES, Vocabulary
from rentlake.operators.sizing import repartition_small_scan
from rentlake.scratch import materialize
from rentlake.sources.folders import exists, publish_small_file, qualify_path
from rentlake.sources.tables import overwrite_table
from rentlake.sources.task_files import open_file, replacing_file

INDEX_SCHEMA = (
    "slot bigint, sequence_id bigint, shard bigint, byte_offset bigint, n_tokens bigint, ids_crc32 bigint, "
    "doc_ids array<bigint>"
)
_FRAGMENT_SCHEMA = "slot bigint, doc_id bigint, ids binary"
_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class TrainingSet:
    """A directory containing the shards, an `index` table of their sequences, and a manifest of these fields."""

    root: str
    key: str
    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str
    end_id: int

    @classmethod
    def open(cls, root: str) -> "TrainingSet":
        """Open the training set at an absolute path. Fails for incomplete sets, as the manifest is written last."""
        with open_file(f"{root}/{_MANIFEST}") as manifest:
            return cls(**{**json.loads(manifest.read()), "root": root})

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.id_type).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the token stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)

    def shard_path(self, shard: int) -> str:
        return f"{self.root}/shard-{shard:08d}.bin"

    def index(self, spark: SparkSession) -> DataFrame:
        """Read the index: one row per sequence with its location, unpadded token count, checksum and document ids."""
        return spark.read.schema(INDEX_SCHEMA).parquet(f"{self.root}/index")

    def sequences(self, from_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield sequences in training order, starting at `from_slot`."""
        first_shard, n_skipped = divmod(from_slot, self.sequences_per_shard)
        for shard in range(
            first_shard, -(-self.n_sequences // self.sequences_per_shard)
        ):
            with open_file(self.shard_path(shard)) as shard_file:
                shard_file.seek(n_skipped * self.stride if shard == first_shard else 0)
                while sequence := shard_file.read(self.stride):
                    yield np.frombuffer(sequence, self.id_type)


def write_training_order(
    documents: DataFrame,
    root: str,
    vocabulary: Vocabulary,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
) -> TrainingSet:
    """Write the documents as a training set under `root`, which must be accessible to both Spark and PyArrow.

    The output is determined by the documents and the key, regardless of partitioning, so task retries and reruns
    after a failure are idempotent. A completed set is never overwritten. Each task holds one shard in memory.

    Texts are tokenized twice, first only to count tokens, which is cheaper than storing a second copy of all ids.

    A null or empty text produces only the end-of-text token, long texts span multiple sequences, and duplicate texts
    are kept. The last sequence of the stream is padded with end-of-text tokens. Empty input produces a set with no
    shards. Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    spark = documents.sparkSession
    root = qualify_path(spark, root)
    if exists(spark, f"{root}/{_MANIFEST}"):
        raise FileExistsError(f"{root} already holds a training set.")

    texts_df = repartition_small_scan(select_document_texts(documents))
    broadcast_vocabulary = BroadcastModel(spark, vocabulary)
    token_counts_df = materialize(
        texts_df.mapInArrow(
            partial(_count_tokens, broadcast_vocabulary), "doc_id bigint, tokens bigint"
        )
    )
    offsets_df, n_tokens = with_exclusive_running_total(
        token_counts_df, ["doc_id"], "tokens", "start"
    )
    layout = TrainingSet(
        root,
        key,
        n_tokens,
        sequence_length,
        sequences_per_shard,
        vocabulary.id_type.str,
        vocabulary.end_id,
    )

    texts_with_offsets_df = texts_df.join(
        broadcast_if_small(offsets_df.select("doc_id", "start")), "doc_id"
    )
    fragments_df = texts_with_offsets_df.mapInArrow(
        partial(_split_into_fragments, broadcast_vocabulary, layout), _FRAGMENT_SCHEMA
    )
    by_shard = fragments_df.groupBy(F.expr(f"slot DIV {sequences_per_shard}"))
    overwrite_table(
        by_shard.applyInArrow(
            lambda fragments: _write_shard(layout, fragments), INDEX_SCHEMA
        ),
        f"{root}/index",
    )
    publish_small_file(
        spark, f"{root}/{_MANIFEST}", json.dumps(asdict(layout), indent=2).encode()
    )
    return layout


def _count_tokens(
    vocabulary: BroadcastModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = vocabulary.load().encoder()
    for block in iter_text_blocks(batches, TOKENIZER_BLOCK_BYTES):
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "tokens": np.diff(encode(block["text"])[1])}
        )


def _split_into_fragments(
    vocabulary: BroadcastModel, layout: TrainingSet, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document and split its tokens at sequence boundaries."""
    encode = vocabulary.load().encoder()
    sequence_length = layout.sequence_length
    for block in iter_text_blocks(batches, TOKENIZER_BLOCK_BYTES):
        doc_ids, starts = numbers(block, "doc_id", "start")
        token_ids, offsets = encode(block["text"])
        first_sequence = starts // sequence_length
        last_sequence = (starts + np.diff(offsets) - 1) // sequence_length
        sequence_ids = concat_ranges(first_sequence, last_sequence - first_sequence + 1)
        doc_indices = np.repeat(
            np.arange(len(block)), last_sequence - first_sequence + 1
        )
        fragment_starts = offsets[doc_indices] + np.maximum(
            sequence_ids * sequence_length - starts[doc_indices], 0
        )
        fragments = to_binary_array(
            token_ids.astype(layout.id_type), np.append(fragment_starts, len(token_ids))
        )
        slots = layout.permutation.forward(sequence_ids)
        yield pa.record_batch(
            {"slot": slots, "doc_id": doc_ids[doc_indices], "ids": fragments}
        )


def _write_shard(layout: TrainingSet, fragments: pa.Table) -> pa.Table:
    """Write the shard for one range of slots and return its index rows."""
    fragments = fragments.sort_by([("slot", "ascending"), ("doc_id", "ascending")])
    fragment_slots, doc_ids = numbers(fragments, "slot", "doc_id")
    data, byte_offsets = flatten_bytes(fragments["ids"].combine_chunks())
    token_ids = data.view(layout.id_type)
    slot_offsets = run_offsets(fragment_slots)
    token_offsets = byte_offsets[slot_offsets] // token_ids.itemsize
    slots = fragment_slots[slot_offsets[:-1]]
    n_tokens = np.diff(token_offsets)
    padded_ids = np.insert(
        token_ids,
        np.repeat(token_offsets[1:], layout.sequence_length - n_tokens),
        layout.end_id,
    )
    shards, positions_in_shard = np.divmod(slots, layout.sequences_per_shard)
    with replacing_file(layout.shard_path(shards[0])) as shard_file:
        shard_file.write(padded_ids.data)
    return pa.table(
        {
            "slot": slots,
            "sequence_id": layout.permutation.inverse(slots),
            "shard": shards,
            "byte_offset": positions_in_shard * layout.stride,
            "n_tokens": n_tokens,
            "ids_crc32": [
                zlib.crc32(sequence)
                for sequence in padded_ids.reshape(-1, layout.sequence_length)
            ],
            "doc_ids": to_list_array(doc_ids, slot_offsets),
        }
    )
