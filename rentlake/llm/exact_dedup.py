"""Find exact duplicate texts with a tree merge of sorted digest runs.

Each partition sorts its digests into a run with one entry per distinct text. Each round merges the runs whose ids
differ only in their lowest digit, as in a binomial reduction, so P runs need log P rounds. Deduplicating at every
level limits skew: a text that makes up a third of the corpus costs one entry per run. As runs grow they are split
into more digest ranges, so every merge fits in a single task. The texts themselves are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from rentlake.llm.arrays import to_binary_array, flatten_bytes, numbers, run_offsets
from rentlake.llm.corpus import lower_ascii, select_document_texts
from rentlake.operators.sizing import repartition_small_scan
from rentlake.scratch import materialize

# Runs are sorted by the 64-bit digest. Entries are merged only if the SHA-256 and size also match.
_ENTRY_DTYPE = np.dtype(
    [
        ("digest", "<u8"),
        ("sha256", "V32"),
        ("size", "<i8"),
        ("rank", "<i8"),
        ("copies", "<i8"),
    ]
)
_RUN_SCHEMA = "run bigint, digest_range bigint, entries binary"
_GROUP_SCHEMA = "digest bigint, sha256 binary, size bigint, rank bigint, copies bigint"


@dataclass(frozen=True)
class MergeTree:
    """Merge tree settings: the number of runs per merge and the approximate entry limit per merge."""

    fan_in: int = 8
    merge_entries: int = 500_000


def find_exact_duplicates(
    documents: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    ignore_ascii_case: bool = False,
    tree: MergeTree = MergeTree(),
) -> DataFrame:
    """Return each document's `keep_id` (the id retained from its group), `group_size`, `kept` and `text_sha256`.

    `keep` selects whether the smallest or largest id is retained. Texts are duplicates if their 64-bit digest,
    SHA-256 and size all match. Null and empty texts are treated as equal, and long texts are hashed in full. Rows
    with a null id are dropped, duplicate ids count once, other columns are not read, and empty input yields no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'.")
    text = lower_ascii("text") if ignore_ascii_case else F.col("text")
    normalized = repartition_small_scan(select_document_texts(documents)).select(
        "doc_id", text.alias("text")
    )
    # Bitwise NOT reverses the sort order of the ids, and applying it again restores them.
    rank_fn = F.bitwise_not if keep == "largest" else F.col
    digests = materialize(
        normalized.select(
            "doc_id",
            F.xxhash64("text").alias("digest"),
            F.unhex(F.sha2("text", 256)).alias("sha256"),
            F.octet_length("text").cast("bigint").alias("size"),
        )
    )
    groups = materialize(
        merge_digests(
            digests.withColumn("rank", rank_fn("doc_id")).drop("doc_id"), tree
        )
    )
    return digests.join(groups, ["digest", "sha256", "size"]).select(
        "doc_id",
        rank_fn("rank").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("doc_id") == rank_fn("rank")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def merge_digests(digests: DataFrame, tree: MergeTree = MergeTree()) -> DataFrame:
    """Aggregate a materialized table by `digest`, `sha256` and `size` into the minimum `rank` and a `copies` count."""
    if tree.fan_in < 2:
        raise ValueError("At least two runs must meet in a merge.")
    n_rows = digests.count()
    run_counts = [digests.rdd.getNumPartitions()]
    while len(run_counts) == 1 or run_counts[-1] > 1:
        run_counts.append(max(1, -(-run_counts[-1] // tree.fan_in)))
    range_counts = [
        n_rows // (n_runs * tree.merge_entries) + 1 for n_runs in run_counts[1:]
    ]

    def group_for_merge(runs: DataFrame) -> GroupedData:
        return runs.withColumn("run", F.expr(f"run DIV {tree.fan_in}")).groupBy(
            "run", "digest_range"
        )

    with_run_ids = digests.withColumn("run", F.spark_partition_id())
    runs = with_run_ids.mapInArrow(
        partial(_sort_into_runs, range_counts[0]), _RUN_SCHEMA
    )
    for n_ranges in range_counts[1:]:
        runs = _merge_into_runs(group_for_merge(runs), n_ranges)
    return group_for_merge(runs).applyInArrow(_merge_into_rows, _GROUP_SCHEMA)


def _sort_into_runs(
    ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        entries = np.ones(len(batch), _ENTRY_DTYPE)
        digests, entries["size"], entries["rank"] = numbers(
            batch, "digest", "size", "rank"
        )
        entries["digest"], entries["sha256"] = digests.view(np.uint64), flatten_bytes(
            batch["sha256"]
        )[0].view("V32")
        yield _split_run_by_range(
            batch["run"][0].as_py(), _deduplicate_entries(entries), ranges
        )


def _merge_into_runs(grouped_runs: GroupedData, ranges: int) -> DataFrame:
    def merge(runs: pa.Table) -> pa.Table:
        return pa.table(
            _split_run_by_range(
                runs["run"][0].as_py(),
                _deduplicate_entries(_decode_entries(runs)),
                ranges,
            )
        )

    return grouped_runs.applyInArrow(merge, _RUN_SCHEMA)


def _merge_into_rows(runs: pa.Table) -> pa.Table:
    entries = _deduplicate_entries(_decode_entries(runs))
    sha256 = to_binary_array(entries["sha256"], np.arange(len(entries) + 1))
    other_columns = {name: entries[name] for name in ("size", "rank", "copies")}
    return pa.table(
        {"digest": entries["digest"].view(np.int64), "sha256": sha256, **other_columns}
    )


def _decode_entries(runs: pa.Table) -> np.ndarray:
    return flatten_bytes(runs["entries"].combine_chunks())[0].view(_ENTRY_DTYPE)


def _deduplicate_entries(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated runs into one entry per text, with the minimum rank and the total number of copies.

    NumPy's stable sort detects the presorted runs in its input and only has to merge them.
    """
    merged = entries[np.argsort(entries["digest"], kind="stable")]
    offsets = run_offsets(merged["digest"], merged["sha256"], merged["size"])
    if len(offsets) != len(run_offsets(merged["digest"])):
        # Digest collision: entries of different texts may be interleaved, so sort by the full key.
        merged.sort(order=["digest", "sha256", "size"])
        offsets = run_offsets(merged["digest"], merged["sha256"], merged["size"])
    distinct = merged[offsets[:-1]]
    distinct["rank"] = np.minimum.reduceat(merged["rank"], offsets[:-1])
    distinct["copies"] = np.add.reduceat(merged["copies"], offsets[:-1])
    return distinct


def _split_run_by_range(
    run_id: int, entries: np.ndarray, ranges: int
) -> pa.RecordBatch:
    """Split a sorted run into `ranges` equal-width digest ranges."""
    range_ids = ((entries["digest"] >> 32) * np.uint64(ranges) >> 32).astype(np.int64)
    offsets = run_offsets(range_ids)
    parts = to_binary_array(entries, offsets)
    return pa.record_batch(
        {
            "run": np.full(len(parts), run_id),
            "digest_range": range_ids[offsets[:-1]],
            "entries": parts,
        }
    )
