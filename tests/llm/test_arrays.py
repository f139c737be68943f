import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rentlake.llm.arrays import hash_words, split_words, iter_text_blocks
from tests.llm.brute_force import words_of

TEXT_FRAGMENTS = ["a", "b", "\x00", "é", "1234567", "x" * 60, " ", "\n", "\x0b", "\xa0"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=8
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_splits_words_per_text_and_hashes_by_content(texts):
    words = split_words(pa.array(["sliced off", *texts]).slice(1))
    values = words.values.to_pylist()
    hashes = hash_words(words.values).tolist()
    assert [
        values[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts))
    assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


def test_limits_block_size_without_splitting_texts():
    texts = ["", "a" * 5000, *["b" * 90] * 50]
    blocks = [
        block["text"].to_pylist()
        for block in iter_text_blocks([pa.record_batch({"text": texts})], 1000)
    ]
    assert sum(blocks, []) == texts and max(map(len, blocks)) == 10
