from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentlake.llm import queries, substring_dedup
from rentlake.llm.substring_dedup import ShuffleSizes, deduplicate_substrings
from rentlake.llm.windows import WindowPartitioner, Windows
from tests.llm.brute_force import deduplicated_substrings
from tests.llm.corpora import make_documents_df, generate_text, read_texts
from tests.support import assert_same_rows, collect_tuples


def test_query_matches_brute_force(spark, corpus_dir):
    assert_same_rows(
        queries.substring_dedup(spark, corpus_dir),
        deduplicated_substrings(read_texts(corpus_dir), 20),
    )


@pytest.mark.parametrize(("window", "max_parcels"), [(1, 100), (11, 100), (16, 3)])
def test_repetitive_texts_from_two_word_vocabulary_match_brute_force(
    spark, tight_limits, window, max_parcels
):
    rng = Random(window)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randint(0, 90)))
        for doc_id in rng.sample(range(99), 70)
    }
    sizes = ShuffleSizes(windows_per_part=300, max_parcels=max_parcels)
    deduped_df = deduplicate_substrings(
        make_documents_df(spark, texts).repartition(4), window, sizes=sizes
    )
    hashed_df = deduped_df.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop(
        "kept_text", "removed"
    )
    assert_same_rows(hashed_df, deduplicated_substrings(texts, window))


def test_keeps_first_occurrence_and_repeats_shorter_than_window(spark):
    passage = generate_text(1, 90)
    texts = {
        5: f"a b\n{passage}  c {generate_text(1, 20)}",
        2: f"d {passage}",
        7: f"{generate_text(1, 19)} e",
    }
    deduped_df = deduplicate_substrings(make_documents_df(spark, texts), max_length=50)
    assert collect_tuples(
        deduped_df, "doc_id", "removed", "kept_text", "longest_repeat"
    ) == [
        (2, [], texts[2], 40),
        (5, [{"start": 2, "end": 92}, {"start": 93, "end": 113}], "a b c", 40),
        (7, [], texts[7], 0),
    ]


def test_hot_window_is_distributed_across_partitions():
    batch = pa.record_batch({"doc_id": range(50), "text": ["same " * 200] * 50})
    (windows,) = substring_dedup._generate_windows(5, [batch])
    shuffle_blocks = WindowPartitioner(
        substring_dedup._content_key, parts=10, max_parcels=10
    ).send(substring_dedup._premark_hot_duplicates(windows))
    sizes = [len(hashes) // 8 for hashes in shuffle_blocks["names"].to_pylist()]
    assert sum(sizes) == 50 * 196 and max(sizes) < 1.2 * sum(sizes) / 10


def test_distinguishes_windows_with_partial_hash_collisions():
    hashes = np.array([5, 5 + 2**63, 5, 5, 9], np.uint64)
    half_hashes = np.array([1, 1, 2, 1, 1], np.uint64)
    windows = Windows(
        np.arange(5), np.zeros(5, int), np.zeros(5, bool), hashes, half_hashes
    )
    assert sorted(substring_dedup._find_frequent_windows(windows, 2)) == [0, 3]
