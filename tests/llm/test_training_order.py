import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentlake.llm import queries
from rentlake.llm.feistel import FeistelPermutation
from rentlake.llm.tokens import Vocabulary
from rentlake.llm.training_order import TrainingSet, write_training_order
from tests.llm.brute_force import token_ids
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, read_texts
from tests.support import collect_rows, collect_tuples

TEXT_FRAGMENTS = [*" \n\t\xa0\u2003\u3000\x1c\x85aÉ語'!😀", "  ", "\xa0 ", "12", "'s"]


@pytest.fixture(scope="module")
def encode(vocabulary):
    return vocabulary.encoder()


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=5,
    )
)
def test_token_ids_match_tokenizers_library(encode, vocabulary, texts):
    ids, offsets = encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [[*token_ids(text), vocabulary.end_id] for text in texts]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.inverse(permutation.forward(indices))) == list(indices)


def test_permutation_output_is_uncorrelated_and_key_dependent():
    indices = np.arange(10_000)
    permuted_a, permuted_b = (
        FeistelPermutation(10**12, key).forward(indices) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([indices[1:], permuted_a[1:], permuted_a[:-1], permuted_b[1:]])
            - np.eye(4)
        ).max()
        < 0.04
    )


def test_shards_contain_full_token_stream_in_permuted_order(
    spark, vocabulary, tmp_path
):
    training_set = write_training_order(
        make_documents_df(spark, EDGE_CASE_TEXTS),
        str(tmp_path),
        vocabulary,
        "key",
        50,
        400,
    )
    stream = [
        token
        for doc_id in sorted(EDGE_CASE_TEXTS)
        for token in [*token_ids(EDGE_CASE_TEXTS[doc_id]), vocabulary.end_id]
    ]
    sequences = list(TrainingSet.open(str(tmp_path)).sequences())
    index = sorted(
        collect_rows(training_set.index(spark)), key=lambda row: row["sequence_id"]
    )

    restored = np.concatenate([sequences[row["slot"]] for row in index]).tolist()
    assert restored == stream + [vocabulary.end_id] * (-len(stream) % 50)
    assert sum(row["n_tokens"] for row in index) == training_set.n_tokens == len(stream)
    assert list(
        dict.fromkeys(doc_id for row in index for doc_id in row["doc_ids"])
    ) == sorted(EDGE_CASE_TEXTS)
    shards = [path.read_bytes() for path in sorted(tmp_path.glob("*.bin"))]
    for row in index:
        assert (
            zlib.crc32(
                shards[row["shard"]][row["byte_offset"] :][: training_set.stride]
            )
            == row["ids_crc32"]
        )
    for slot in (1, 400, 777, len(sequences)):
        assert np.array_equal(list(training_set.sequences(slot)), sequences[slot:])


def test_files_do_not_depend_on_partitioning_and_are_never_overwritten(
    spark, vocabulary, tight_limits, tmp_path
):
    def write_and_read_shards(name: str, n_partitions: int) -> list[bytes]:
        docs = make_documents_df(spark, EDGE_CASE_TEXTS).repartition(n_partitions)
        write_training_order(docs, f"{tmp_path}/{name}", vocabulary, "key", 64, 500)
        return [path.read_bytes() for path in sorted(tmp_path.glob(f"{name}/*.bin"))]

    assert write_and_read_shards("one", 1) == write_and_read_shards("five", 5) != []
    with pytest.raises(FileExistsError):
        write_and_read_shards("one", 1)


def test_query_lists_every_slot_once(spark, corpus_dir):
    index = collect_tuples(
        queries.training_order(spark, corpus_dir), "slot", "n_tokens"
    )
    assert [slot for slot, _ in index] == list(range(len(index)))
    assert sum(n_tokens for _, n_tokens in index) == sum(
        len(token_ids(text)) + 1 for text in read_texts(corpus_dir).values()
    )
