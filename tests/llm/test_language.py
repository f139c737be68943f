import math
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from rentlake.llm import queries
from rentlake.llm.language import LanguageModel, code_lengths
from rentlake.llm.ppm import ContextTree, byte_grams
from tests.llm.corpora import make_documents_df, generate_text, table
from tests.support import collect_rows, read_rows, collect_tuples

TRAINING_TEXTS = ["abracadabra", "", "a", generate_text(1, 300, "bb")]


def build_context_tree(texts: list[str], order: int) -> ContextTree:
    return ContextTree(
        *np.unique(byte_grams(pa.array(texts), order)[0], return_counts=True), order
    )


def iter_context_byte_pairs(text: str, order: int):
    padded = b"\xff" * order + text.encode()
    return ((padded[i - order : i], padded[i]) for i in range(order, len(padded)))


def brute_force_code_length(text: str, order: int) -> float:
    context_counts, bits = defaultdict(Counter), 0.0
    for context, byte in (
        pair
        for sample in TRAINING_TEXTS
        for pair in iter_context_byte_pairs(sample, order)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    for context, byte in iter_context_byte_pairs(text, order):
        excluded = set()
        for byte_counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def make_labelled_df(spark, *examples: tuple):
    rows = [
        {"doc_id": doc_id, "lang": lang, "text": text}
        for doc_id, (lang, text) in enumerate(examples)
    ]
    return spark.createDataFrame(table("documents", rows))


@pytest.mark.parametrize("order", [0, 1, 3, 6])
def test_code_lengths_match_brute_force(order):
    texts = [
        "",
        "abra",
        "b",
        "",
        generate_text(2, 50, "bb"),
        generate_text(3, 50),
        "😀\x00",
        "",
    ]
    bits = code_lengths(
        [build_context_tree(TRAINING_TEXTS, order)], order, pa.array(texts)
    )
    assert bits[:, 0] == pytest.approx(
        [brute_force_code_length(text, order) for text in texts]
    )


@pytest.mark.parametrize("context", [b"abr", b"xxa", b"sch", b"\x00\x01\x02"])
def test_next_byte_probabilities_sum_to_one(context):
    bits = build_context_tree(TRAINING_TEXTS, 3).code_lengths(
        (int.from_bytes(context) << 8) + np.arange(256)
    )
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_identify_uses_full_text_and_returns_undetermined_without_letters(spark):
    examples = [
        (lang, generate_text(seed, 200, lang))
        for lang in ("aa", "bb")
        for seed in range(5)
    ]
    model = LanguageModel.fit(
        make_labelled_df(spark, *examples, (None, "words"), ("cc", None)), max_grams=600
    )
    texts = {
        1: generate_text(9, 5),
        2: f"{generate_text(9, 5000)} {generate_text(9, 30_000, 'bb')}",
        3: None,
        4: "",
        5: "12 !? 😀",
    }
    predictions = collect_tuples(
        model.identify(make_documents_df(spark, texts)), "doc_id", "lang_pred", "score"
    )
    assert predictions == [
        (1, "aa", pytest.approx(1)),
        (2, "bb", 1),
        (3, "und", 0),
        (4, "und", 0),
        (5, "und", 0),
    ]


def test_identify_breaks_ties_alphabetically_and_returns_undetermined_without_training_data(
    spark,
):
    docs = make_documents_df(spark, {1: "語"})
    tied_model = LanguageModel.fit(
        make_labelled_df(spark, ("y", "same"), ("x", "same"), ("y", "same"))
    )
    assert collect_tuples(tied_model.identify(docs), "lang_pred", "score") == [
        ("x", 0.5)
    ]
    assert collect_tuples(
        LanguageModel.fit(make_labelled_df(spark)).identify(docs), "lang_pred", "score"
    ) == [("und", 0)]


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")
    }
    held_out = [
        row
        for row in collect_rows(queries.language_id(spark, medium_dir))
        if row["held_out"]
    ]
    assert 0.2 < len(held_out) / len(true_langs) < 0.3
    assert (
        mean(row["lang_pred"] == true_langs[row["doc_id"]] for row in held_out) >= 0.97
    )
