import zlib
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlake.llm import queries
from rentlake.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    chunk_documents,
    pack_examples,
    place_by_dot_product,
)
from tests.llm.brute_force import token_ids
from tests.llm.corpora import generate_text, read_texts
from tests.support import collect_rows, collect_tuples


def group_rows(
    rows: list[dict], group_key: str, sort_key: str
) -> dict[int, list[dict]]:
    return {
        key: list(group)
        for key, group in groupby(
            sorted(rows, key=itemgetter(group_key, sort_key)), itemgetter(group_key)
        )
    }


def assert_contiguous(chunks: list[dict], offset_column: str) -> None:
    assert [chunk[offset_column] for chunk in chunks] == [
        0,
        *accumulate(chunk["length"] for chunk in chunks[:-1]),
    ]


def test_query_packs_every_token_once_with_little_padding(spark, corpus_dir):
    rows = collect_rows(queries.packing(spark, corpus_dir))
    texts = read_texts(corpus_dir)
    by_document = group_rows(rows, "doc_id", "start")
    sequences = group_rows(rows, "sequence_id", "offset")
    assert by_document.keys() == texts.keys()
    for doc_id, chunks in by_document.items():
        ids = np.array([*token_ids(texts[doc_id]), 0], "<u4")
        assert_contiguous(chunks, "start")
        assert (
            {chunk["doc_tokens"] for chunk in chunks}
            == {sum(chunk["length"] for chunk in chunks)}
            == {len(ids)}
        )
        assert all(
            zlib.crc32(ids[chunk["start"] :][: chunk["length"]]) == chunk["ids_crc32"]
            for chunk in chunks
        )
    assert list(sequences) == list(range(len(sequences)))
    for chunks in sequences.values():
        assert_contiguous(chunks, "offset")
        assert sum(chunk["length"] for chunk in chunks) <= 1024
    assert sum(row["length"] for row in rows) >= 0.97 * 1024 * len(sequences)


def test_pairs_examples_with_high_and_low_loss_token_counts():
    sequence_ids, _ = place_by_dot_product(
        np.full(8, 50), np.repeat([5, 45], 4), SequenceLimits(100, 4, 50)
    )
    assert sorted(sequence_ids[:4]) == sorted(sequence_ids[4:]) == [0, 1, 2, 3]


@pytest.mark.parametrize(
    ("limits", "fill"),
    [
        pytest.param(SequenceLimits(200, 50, 200), 0.95, id="tokens"),
        pytest.param(SequenceLimits(200, 3, 200), 0.95, id="segments"),
        pytest.param(SequenceLimits(200, 50, 70), 0.85, id="loss"),
        pytest.param(SequenceLimits(200, 7, 100), 0.8, id="all_three"),
    ],
)
def test_respects_all_limits_with_high_utilization_of_tightest_limit(limits, fill):
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 60, 2000)
    loss_tokens = rng.integers(0, lengths + 1)
    sequence_ids, _ = place_by_dot_product(lengths, loss_tokens, limits)
    loads = [
        np.bincount(sequence_ids, lengths),
        np.bincount(sequence_ids),
        np.bincount(sequence_ids, loss_tokens),
    ]
    utilizations = [
        load / limit
        for load, limit in zip(
            loads, (limits.tokens, limits.segments, limits.loss_tokens)
        )
    ]
    assert max(utilization.max() for utilization in utilizations) <= 1
    assert max(utilization.mean() for utilization in utilizations) >= fill


def test_rejects_oversized_example():
    with pytest.raises(ValueError, match="Cut it first"):
        place_by_dot_product(np.array([5]), np.array([5]), SequenceLimits(10, 1, 4))


def test_instruction_data_round_trips_with_loss_on_answers_only(
    spark, vocabulary, tight_limits
):
    # The prompts and answers are synthetic.
    turns = [
        (
            n,
            generate_text(n, n % 30) if n % 7 else None,
            generate_text(-n, n % 19) if n % 5 else None,
        )
        for n in range(120)
    ]
    limits = SequenceLimits(tokens=64, segments=4, loss_tokens=24)
    examples = spark.createDataFrame(
        turns, "doc_id bigint, question string, text string"
    )
    chunks = chunk_documents(examples, vocabulary, limits, prompt="question")
    packed_df = pack_examples(chunks, limits, pool_size=70)
    assert collect_tuples(packed_df) == collect_tuples(
        pack_examples(chunks.repartition(7), limits, pool_size=70)
    )

    restored = []
    for sequence in collect_rows(assemble_sequences(packed_df, limits, pad_id=7)):
        ids, segments = (
            np.frombuffer(sequence["ids"], "<u4").tolist(),
            sequence["segments"],
        )
        n_tokens = sum(segment["length"] for segment in segments)
        assert ids[n_tokens:] == [7] * (64 - n_tokens)
        assert (
            len(segments) <= 4
            and sum(segment["loss_tokens"] for segment in segments) <= 24
        )
        for segment in segments:
            for i in range(segment["length"]):
                is_loss_token = i >= segment["length"] - segment["loss_tokens"]
                restored.append(
                    (
                        segment["doc_id"],
                        segment["start"] + i,
                        ids[segment["offset"] + i],
                        is_loss_token,
                    )
                )
    assert sorted(restored) == [
        (doc_id, i, token, i >= len(token_ids(question)))
        for doc_id, question, answer in turns
        for i, token in enumerate(
            [*token_ids(question), *token_ids(answer), vocabulary.end_id]
        )
    ]


def test_preserves_duplicate_examples_nulls_and_extra_columns(spark):
    schema = "doc_id bigint, start bigint, length int, loss_tokens int, pool string, offset string"
    examples = spark.createDataFrame(
        [(1, 0, 6, 1, "a", "x")] * 2 + [(None, None, None, None, None, None)], schema
    )
    packed_df = pack_examples(
        examples.withColumn("example", F.lit(1)), SequenceLimits(10, 5, 10)
    )
    placements = collect_tuples(packed_df, "pool", "example", "sequence_id", "offset")
    assert placements == [(None, 1, 0, 6), ("a", 1, 0, 0), ("a", 1, 1, 0)]
