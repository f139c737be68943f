"""Candidate pair generation for text similarity joins, with no cross join and no false negatives.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). The tokens of every text are sorted in a common order,
by ascending frequency. If a match may be missing k of a text's tokens, the first shared token is among the text's
first k + 1, and the second among its first k + 2. Each text is therefore indexed by those prefix tokens, or by
token pairs where a single token is too frequent to be selective, and joined only to texts with the same signature.

A bitmap filter then prunes most candidates during the join, using a 64-bit fingerprint in which every token flips
one bit (Sandes, Teodoro and Melo, 2020): two fingerprints cannot differ in more bits than their texts do in tokens.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.operators.relational import join_null_safe, make_struct
from rentlake.operators.sizing import transform_by_group_size
from rentlake.scratch import materialize

# A token that occurs in at most this many texts of a block is used as a single-token signature.
_MAX_RARE_FREQUENCY = 32
_TILE_ROWS = 1_000
_MAX_FREQUENCY_SENTINEL = 2**63 - 1


def generate_candidate_pairs(
    texts: DataFrame, blocking_keys: Sequence[str], max_missing_tokens: Column
) -> DataFrame:
    """Return the distinct candidate pairs `a`, `b` within each block, along with the blocking keys.

    Each input row must have a `text` that is unique within its block and a set of `tokens`; `a` and `b` are structs
    of both. The result includes every pair in which neither lacks more than `max_missing_tokens` of the other's tokens.
    """
    texts_with_ids = materialize(
        texts.select(
            *blocking_keys,
            "text",
            "tokens",
            F.monotonically_increasing_id().alias("id"),
        )
    )
    tokenized = texts_with_ids.select(
        "id",
        F.xxhash64(*blocking_keys).alias("block"),
        max_missing_tokens.alias("may_lack"),
        "tokens",
    )
    signature_index = materialize(_index_by_signature(tokenized))
    id_pairs = transform_by_group_size(
        signature_index,
        ["signature"],
        small=_self_join_on_signature,
        hot=_self_join_in_tiles,
        small_rows=_TILE_ROWS,
    ).distinct()
    left = texts_with_ids.select(
        "id", *blocking_keys, F.struct("text", "tokens").alias("a")
    )
    right = texts_with_ids.select(
        F.col("id").alias("other_id"),
        *blocking_keys,
        F.struct("text", "tokens").alias("b"),
    )
    return (
        id_pairs.join(left, "id")
        .join(right, ["other_id", *blocking_keys])
        .select(*blocking_keys, "a", "b")
    )


def _index_by_signature(tokenized: DataFrame) -> DataFrame:
    occurrences = tokenized.select(
        "id", "block", "may_lack", F.explode("tokens").alias("token")
    )
    frequencies = occurrences.groupBy("block", "token").agg(F.count("*").alias("texts"))
    # Pad every text with two sentinel tokens, since very short texts can match without sharing enough real ones.
    padding = F.array_repeat(
        make_struct(texts=F.lit(_MAX_FREQUENCY_SENTINEL), token=F.lit("")), 2
    )
    tokens_by_frequency = F.concat(
        F.sort_array(F.collect_list(F.struct("texts", "token"))), padding
    )
    prefixes = (
        join_null_safe(occurrences, frequencies, ["block", "token"])
        .groupBy("id", "block", "may_lack")
        .agg(
            F.slice(tokens_by_frequency, 1, F.col("may_lack") + 2).alias("prefix"),
            F.expr("bit_xor(shiftleft(1L, hash(token) & 63))").alias("fingerprint"),
        )
    )
    passthrough_columns = ["id", "may_lack", "fingerprint"]
    lead_tokens = prefixes.select(
        *passthrough_columns,
        "block",
        F.col("prefix.token").alias("tokens"),
        F.posexplode("prefix").alias("position", "lead"),
    ).filter((F.col("position") < F.size("tokens") - 1) & (F.col("lead.texts") > 1))
    later_tokens = F.slice("tokens", F.col("position") + 2, F.size("tokens"))
    second_tokens = F.when(F.col("lead.texts") > _MAX_RARE_FREQUENCY, later_tokens)
    signature_tokens = lead_tokens.select(
        *passthrough_columns,
        "block",
        "lead.token",
        F.explode_outer(second_tokens).alias("companion"),
    )
    return signature_tokens.select(
        *passthrough_columns,
        F.xxhash64("block", "token", "companion").alias("signature"),
    )


def _self_join_on_signature(filed: DataFrame) -> DataFrame:
    return _join_candidates(filed, filed, ["signature"])


def _self_join_in_tiles(filed: DataFrame) -> DataFrame:
    """Self-join skewed signatures, salting the join key with a tile number to spread the pairs across tasks."""
    tile_counts = filed.groupBy("signature").agg(
        F.ceil(F.count("*") / _TILE_ROWS).alias("tiles")
    )
    with_tile_counts = join_null_safe(filed, tile_counts, ["signature"])
    salted = with_tile_counts.withColumn("tile", F.pmod(F.xxhash64("id"), "tiles") + 1)
    replicated = with_tile_counts.withColumn(
        "tile", F.explode(F.sequence(F.lit(1), "tiles"))
    )
    join_keys = ["signature", "tile"]
    num_partitions = filed.sparkSession.sparkContext.defaultParallelism
    return _join_candidates(
        salted.repartition(num_partitions, *join_keys),
        replicated.repartition(num_partitions, *join_keys),
        join_keys,
    )


def _join_candidates(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    right_renamed = right.select(
        *join_keys,
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("id", "may_lack", "fingerprint")
        ),
    )
    hamming_distance = F.bit_count(
        F.col("fingerprint").bitwiseXOR(F.col("other_fingerprint"))
    )
    is_candidate = (F.col("id") < F.col("other_id")) & (
        hamming_distance <= F.col("may_lack") + F.col("other_may_lack")
    )
    return (
        left.join(right_renamed, join_keys)
        .filter(is_candidate)
        .select("id", "other_id")
    )
