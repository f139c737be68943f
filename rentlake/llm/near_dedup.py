"""Group near-duplicate documents using SuperMinHash signatures, LSH banding, exact verification and union-find.

A bucket's pairs are never enumerated, because a single duplicate group may be a third of the corpus:

1. Collapse documents with identical shingle sets up front.
2. Compare each bucket member only with the pivot, the bucket's most central member. This resolves most buckets.
3. In buckets that still contain multiple groups, prune members with too many unique shingles.
4. Compare the remaining members exactly in bounded-size tiles, which emit union-find trees instead of pairs.

Any two documents that share a bucket and meet the similarity threshold therefore end up in the same group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.llm.arrays import to_list_array, factorize, numbers, iter_text_blocks
from rentlake.llm.corpus import hash_partition_id, select_document_texts
from rentlake.llm.joins import broadcast_if_small, bloom_filter_join
from rentlake.llm.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from rentlake.llm.union_find import find_roots, union_find
from rentlake.operators.sizing import repartition_small_scan
from rentlake.scratch import ScratchTables

_SIGNATURE_BLOCK_BYTES = 1024 * 1024
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class NearDuplicateRule:
    """Similarity criteria and search settings for near-duplicate detection.

    Each band has `band_rows` signature slots. The band count is chosen so that a pair exactly at `threshold` shares
    no band with probability below `miss_rate`. Each side of a tile holds about `tile_documents` documents or
    `tile_shingles` shingles, whichever limit is reached first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 5
    miss_rate: float = 1e-6
    tile_documents: int = 500
    tile_shingles: int = 500_000

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1.")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log(1 - self.threshold**self.band_rows)
        )

    def are_similar(
        self, overlap: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check the Jaccard threshold in integer arithmetic, given two sets' intersection size and summed sizes."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            overlap * (ratio.denominator + ratio.numerator)
            >= size_sum * ratio.numerator
        )


def find_near_duplicate_groups(
    documents: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return each document's `n_shingles`, `component_id` (its group's smallest id) and `kept` (true for that id).

    Documents are linked if the Jaccard similarity of their word shingle sets meets the threshold, and groups are
    the connected components. Words are split on ASCII whitespace with A-Z lowercased, and shingles are compared by
    64-bit hash.

    A text shorter than the shingle size forms a single shingle. Null, empty and blank texts have no shingles and
    are never linked. Long texts are not truncated. Rows with a null id are dropped, duplicate ids count once, other
    columns are not read, and empty input yields no rows.
    """
    texts = repartition_small_scan(select_document_texts(documents))
    scratch = ScratchTables(documents.sparkSession)
    signatures = scratch.store(
        texts.mapInArrow(
            partial(_compute_band_key_batches, rule),
            "doc_id bigint, size bigint, set_digest binary, buckets array<bigint>",
        )
    )
    canonical_ids = scratch.store(
        signatures.filter(F.col("size") > 0)
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("first"))
    )
    distinct = signatures.join(
        broadcast_if_small(canonical_ids.select(F.col("first").alias("doc_id"))),
        "doc_id",
        "left_semi",
    )
    members = _filter_colliding_buckets(
        distinct.select("doc_id", "size", F.explode("buckets").alias("bucket")), scratch
    )

    candidates = scratch.store(
        members.groupBy("doc_id").agg(F.sum("members").alias("centrality"))
    )
    candidate_texts = bloom_filter_join(
        texts, candidates.select("doc_id"), "doc_id", "left_semi"
    )
    shingle_sets = scratch.store(
        candidate_texts.mapInArrow(
            partial(_compute_shingle_batches, rule),
            "doc_id bigint, shingles array<bigint>",
        )
    )

    pivot_pairs = _with_pivots(members, candidates, scratch)
    groups = union_find(
        _verify_pairs(
            pivot_pairs.select("doc_id", "pivot").distinct(), shingle_sets, rule
        )
    )
    unresolved = _find_unresolved_members(
        pivot_pairs, groups, shingle_sets, rule, scratch
    )
    if not unresolved.isEmpty():
        groups = union_find(
            groups.union(
                scratch.store(_link_in_tiles(unresolved, shingle_sets, rule, scratch))
            )
        )
    scratch.free(shingle_sets)

    component = F.coalesce("root", "first", "doc_id")
    return (
        signatures.join(canonical_ids, "set_digest", "left")
        .join(groups, F.coalesce("first", "doc_id") == F.col("node"), "left")
        .select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component.alias("component_id"),
            (component == F.col("doc_id")).alias("kept"),
        )
    )


def _filter_colliding_buckets(members: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Keep rows in buckets with more than one document, adding the bucket size as `members`."""
    colliding = scratch.store(
        members.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    return scratch.store(members.join(broadcast_if_small(colliding), "bucket"))


def _with_pivots(
    members: DataFrame, candidates: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Pair each non-pivot member with its bucket's `pivot`: the member with the most collisions, e.g. an original."""
    most_central = F.max_by(
        "doc_id", F.struct("centrality", F.bitwise_not("doc_id"))
    ).alias("pivot")
    pivots = scratch.store(
        members.join(candidates, "doc_id").groupBy("bucket").agg(most_central)
    )
    return scratch.store(
        members.join(pivots, "bucket")
        .filter(F.col("doc_id") != F.col("pivot"))
        .drop("members")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Return the (`doc_id`, `pivot`) pairs whose full shingle sets meet the similarity threshold."""
    with_sets = pairs.join(shingle_sets, "doc_id").join(
        shingle_sets.toDF("pivot", "others"), "pivot"
    )
    overlap = F.size(F.array_intersect("shingles", "others")).cast("bigint")
    size_sum = F.size("shingles").cast("bigint") + F.size("others")
    return with_sets.filter(rule.are_similar(overlap, size_sum)).select(
        "doc_id", "pivot"
    )


def _find_unresolved_members(
    pivot_pairs: DataFrame,
    groups: DataFrame,
    shingle_sets: DataFrame,
    rule: NearDuplicateRule,
    scratch: ScratchTables,
) -> DataFrame:
    """Return the members that could still link to another group in their bucket, with their current `group`."""
    with_roots = pivot_pairs.join(groups.toDF("doc_id", "root"), "doc_id", "left")
    group = F.coalesce("root", "doc_id")
    unresolved = _filter_multi_group_buckets(
        with_roots.select("bucket", "doc_id", "size", group.alias("group")), scratch
    )
    if unresolved.isEmpty():
        return unresolved
    # A shingle that occurs in only one of these documents cannot contribute to any intersection.
    shingles = shingle_sets.join(unresolved, "doc_id", "left_semi")
    by_shingle = shingles.select(
        "doc_id", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    ).filter(F.col("holders") == 1)
    unique_counts = scratch.store(
        unique.groupBy("doc_id").agg(F.count("*").alias("own"))
    )
    max_overlap = F.col("size") - F.coalesce("own", F.lit(0))
    may_link = rule.are_similar(
        max_overlap, F.col("size") + F.greatest("smallest", max_overlap)
    )
    return _filter_multi_group_buckets(
        unresolved.join(unique_counts, "doc_id", "left")
        .filter(may_link)
        .drop("own", "smallest"),
        scratch,
    )


def _filter_multi_group_buckets(
    members: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Keep rows in buckets with more than one group, adding the bucket's minimum set size as `smallest`."""
    bucket_stats = members.groupBy("bucket").agg(
        F.min("size").alias("smallest"),
        (F.min("group") != F.max("group")).alias("is_mixed"),
    )
    return scratch.store(
        members.join(
            scratch.store(bucket_stats.filter("is_mixed").drop("is_mixed")), "bucket"
        )
    )


def _link_in_tiles(
    members: DataFrame,
    shingle_sets: DataFrame,
    rule: NearDuplicateRule,
    scratch: ScratchTables,
) -> DataFrame:
    """Find edges between the groups in each bucket. Large buckets are sharded, and each pair of shards is a tile."""
    n_shards = F.ceil(
        F.greatest(
            F.count("*") / rule.tile_documents, F.sum("size") / rule.tile_shingles
        )
    )
    shard_counts = scratch.store(members.groupBy("bucket").agg(n_shards.alias("sides")))
    sharded = members.join(shard_counts, "bucket").select(
        "bucket",
        "doc_id",
        "size",
        "group",
        "sides",
        hash_partition_id(F.col("sides"), "doc_id").alias("side"),
    )
    replicated = sharded.join(shingle_sets, "doc_id").withColumn(
        "facing", F.explode(F.sequence(F.lit(0), F.col("sides") - 1))
    )
    tiles = replicated.groupBy(
        "bucket", F.least("side", "facing"), F.greatest("side", "facing")
    )
    return tiles.applyInArrow(
        lambda tile: _link_tile(rule, tile), "node bigint, root bigint"
    )


def _link_tile(rule: NearDuplicateRule, tile: pa.Table) -> pa.Table:
    """Compute pairwise shingle overlaps by binary matrix multiplication and merge the groups of similar members."""
    sizes, groups = numbers(tile, "size", "group")
    shingle_ids = factorize(tile["shingles"].combine_chunks().flatten().to_numpy())[0]
    is_shared = (np.bincount(shingle_ids) > 1)[shingle_ids]
    rows = np.repeat(np.arange(len(tile)), sizes)[is_shared]
    columns = factorize(shingle_ids[is_shared])[0]
    overlaps = np.zeros((len(tile), len(tile)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        matrix = np.zeros(
            (len(tile), min(_MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (matrix @ matrix.T).astype(np.int64)
    left, right = np.nonzero(
        rule.are_similar(overlaps, sizes[:, None] + sizes) & (groups[:, None] < groups)
    )
    return pa.table(
        list(find_roots(groups[left], groups[right])), names=["node", "root"]
    )


def _compute_band_key_batches(
    rule: NearDuplicateRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _SIGNATURE_BLOCK_BYTES):
        sets = build_shingle_sets(block["text"], rule.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(sets, rule.bands * rule.band_rows), rule.bands
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "size": np.diff(sets.offsets),
                "set_digest": list(
                    map(
                        xxhash.xxh3_128_digest,
                        np.split(sets.elements, sets.offsets[1:-1]),
                    )
                ),
                "buckets": to_list_array(
                    band_keys.reshape(-1).view(np.int64),
                    np.arange(len(block) + 1) * rule.bands,
                ),
            }
        )


def _compute_shingle_batches(
    rule: NearDuplicateRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        sets = build_shingle_sets(block["text"], rule.shingle_words)
        shingles = to_list_array(sets.elements.view(np.int64), sets.offsets)
        yield pa.record_batch({"doc_id": block["doc_id"], "shingles": shingles})
