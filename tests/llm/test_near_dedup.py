from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlake.llm import near_dedup, queries
from rentlake.llm.arrays import sizes_to_offsets, splitmix64
from rentlake.llm.near_dedup import NearDuplicateRule, find_near_duplicate_groups
from rentlake.llm.superminhash import ShingleSets, compute_signatures
from rentlake.llm.union_find import union_find
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    generate_text,
    read_texts,
)
from tests.support import assert_same_rows, collect_tuples


def sign(sets: list[np.ndarray], size: int) -> np.ndarray:
    return compute_signatures(
        ShingleSets(
            np.concatenate(sets), sizes_to_offsets([len(shingles) for shingles in sets])
        ),
        size,
    )


def brute_force_signature(elements: np.ndarray, size: int) -> list[int]:
    signature = [2**64 - 1] * size
    for element in elements:
        state = np.array([element])
        slots = list(range(size))
        for rank in range(size):
            state = splitmix64(state)
            high_bits, fraction = divmod(int(state[0]), 2**32)
            swap_index = rank + (high_bits * (size - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(signature[slots[rank]], rank << 32 | fraction)
    return signature


def test_early_stopping_does_not_change_signatures():
    sets = [
        np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
        for size in (1, 0, 2, 15, 300)
    ]
    assert sign(sets, 24).tolist() == [
        brute_force_signature(shingles, 24) for shingles in sets
    ]


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(2**64, size=(2000, 40), dtype=np.uint64)
    estimates = (sign(list(unions[:, :30]), 64) == sign(list(unions[:, 10:]), 64)).mean(
        axis=1
    )
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * (0.5 * 0.5 / 64)


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force.near_duplicate_groups(read_texts(corpus_dir), 85)
    assert_same_rows(queries.near_dedup(spark, corpus_dir), expected)


def test_similarity_threshold_is_inclusive(spark):
    texts = {
        1: generate_text(1, 24),
        2: generate_text(1, 21),
        3: generate_text(2, 24),
        4: generate_text(2, 20),
    }
    groups = find_near_duplicate_groups(
        make_documents_df(spark, texts), NearDuplicateRule(threshold=0.85)
    )
    assert collect_tuples(groups, "doc_id", "n_shingles", "component_id") == [
        (1, 20, 1),
        (2, 17, 1),
        (3, 20, 3),
        (4, 16, 4),
    ]


@pytest.mark.parametrize("pivots_link", [True, False])
def test_large_cluster_near_threshold_matches_brute_force(
    spark, tight_limits, monkeypatch, pivots_link
):
    if not pivots_link:
        # Give each bucket a non-member pivot so that all edges must come from the tiled comparisons.
        monkeypatch.setattr(
            near_dedup,
            "_with_pivots",
            lambda members, *_: members.withColumn("pivot", F.lit(-1)),
        )
    rng, variants = Random(1), [generate_text(1, 120)]
    for i in range(250):
        positions = rng.sample(range(120), rng.choice([1, 1, 2, 3, 6]))
        variants.append(
            replace_words(rng.choice(variants[-30:]), *positions, mark=f"v{i}-")
        )
    rng.shuffle(variants)
    texts = dict(enumerate(variants + variants[:20]))
    expected = list(brute_force.near_duplicate_groups(texts, 80))
    assert 20 < sum(row["kept"] for row in expected) < 200
    assert_same_rows(
        find_near_duplicate_groups(
            make_documents_df(spark, texts), NearDuplicateRule(tile_documents=12)
        ),
        expected,
    )


def test_union_find_handles_large_path_and_star_graphs(spark, tight_limits):
    path_edges = spark.range(1, 3000, 1, 5).select(
        F.col("id") * 1009 % 3001, (F.col("id") + 1) * 1009 % 3001
    )
    star_edges = spark.range(5000, 9000, 1, 5).select("id", F.lit(7000).cast("bigint"))
    roots = union_find(path_edges.union(star_edges).repartition(7), links_per_task=500)
    assert collect_tuples(roots) == [(node, 1) for node in range(2, 3001)] + [
        (node, 5000) for node in range(5001, 9000)
    ]
