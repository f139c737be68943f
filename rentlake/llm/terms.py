"""Term extraction and feature selection for labelled texts.

A term is either a lowercased word or a prefix stem shared by inflected forms: the word's first four to eight
characters followed by '*'.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.llm.arrays import (
    Words,
    to_list_array,
    factorize,
    offsets_to_row_indices,
    split_words,
    iter_text_blocks,
)

COUNTS_SCHEMA = "doc_id bigint, n_words bigint, terms array<int>, counts array<int>"
_STEM_LENGTHS = range(4, 9)
_MIN_COUNT_THRESHOLDS = (1, 2)
# ASCII letters and digits, plus all non-ASCII bytes. Non-ASCII punctuation is stripped before splitting.
_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"


def select_terms(
    examples_df: DataFrame, max_terms: int, min_evidence: float, min_precision: float
) -> list[str]:
    """Return the terms most significantly associated with `label` 1, in descending order of significance.

    Evidence is the log-likelihood ratio G of a term's 2 x 2 contingency table (Dunning, 1993), which works well for
    rare terms. The positive fraction of the texts containing a term must also be at least `min_precision`, because
    common words can score highly just by appearing in many duplicates of one labelled text.

    Each term is tested twice, on the texts that contain it at least once and at least twice, and is selected if
    either test passes. A word that appears incidentally in long clean texts can therefore still be discriminative.
    """
    n_texts, n_positive = examples_df.select(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positive in (0, n_texts):
        return []
    partial_counts_df = examples_df.mapInArrow(
        _count_document_frequencies,
        "term string, uses int, texts bigint, positive bigint",
    )
    totals_df = partial_counts_df.groupBy("term", "uses").agg(
        F.sum("texts").alias("texts"), F.sum("positive").alias("positive")
    )
    doc_freq = F.col("texts")
    positive_freq = F.col("positive")
    split_log_likelihood = _log_likelihood(positive_freq, doc_freq) + _log_likelihood(
        n_positive - positive_freq, n_texts - doc_freq
    )
    g_statistic = 2 * (
        split_log_likelihood - _log_likelihood(F.lit(n_positive), F.lit(n_texts))
    )
    predicts_positive = (positive_freq * n_texts > doc_freq * n_positive) & (
        positive_freq >= doc_freq * min_precision
    )
    significant_df = totals_df.filter(predicts_positive & (g_statistic >= min_evidence))
    ranked_df = (
        significant_df.groupBy("term")
        .agg(F.max(g_statistic).alias("evidence"))
        .orderBy(F.desc("evidence"), "term")
    )
    return [row.term for row in ranked_df.limit(max_terms).collect()]


def count_terms(texts_df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return each document's `n_words`, its `terms` as sorted vocabulary indices, and their `counts`."""
    return texts_df.select("doc_id", "text").mapInArrow(
        partial(_count_terms, vocabulary), COUNTS_SCHEMA
    )


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood of `successes` out of `trials` at the observed success rate."""
    return sum(
        F.when(count > 0, count * F.log(count / trials)).otherwise(0)
        for count in (successes, trials - successes)
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "),
        _IS_WORD_BYTE,
    )


def _iter_word_forms(words: pa.StringArray) -> Iterator[pa.StringArray]:
    """Yield the full words, then their stems for each stem length, with null where a word is too short."""
    yield words
    word_lengths = pc.utf8_length(words)
    for stem_length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(word_lengths, stem_length), stems, None)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count, per block, the `texts` that contain each term at least `uses` times and how many are `positive`."""
    for block in iter_text_blocks(batches):
        words = _tokenize(block["text"])
        encoded = words.values.dictionary_encode()
        labels = block["label"].to_numpy()
        posting_indices, postings = factorize(
            offsets_to_row_indices(words.offsets) << 32 | encoded.indices.to_numpy()
        )
        word_counts = np.bincount(posting_indices)
        for form in _iter_word_forms(encoded.dictionary):
            terms = form.dictionary_encode()
            term_ids = terms.indices.fill_null(-1).to_numpy()[postings & 0xFFFFFFFF]
            pair_indices, doc_term_pairs = factorize(
                (postings >> 32 << 32 | term_ids)[term_ids >= 0]
            )
            term_counts = np.bincount(pair_indices, word_counts[term_ids >= 0])
            for min_count in _MIN_COUNT_THRESHOLDS:
                frequent_pairs = doc_term_pairs[term_counts >= min_count]
                doc_freq = np.bincount(
                    frequent_pairs & 0xFFFFFFFF, minlength=len(terms.dictionary)
                )
                positive_freq = np.bincount(
                    frequent_pairs[labels[frequent_pairs >> 32] == 1] & 0xFFFFFFFF,
                    minlength=len(doc_freq),
                )
                count_columns = {
                    "uses": np.full(len(doc_freq), min_count, np.int32),
                    "texts": doc_freq,
                    "positive": positive_freq,
                }
                yield pa.record_batch(
                    {"term": terms.dictionary, **count_columns}
                ).filter(doc_freq > 0)


def _count_terms(
    vocabulary: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary_array = pa.array(vocabulary, pa.string())
    for block in iter_text_blocks(batches):
        words = _tokenize(block["text"])
        encoded = words.values.dictionary_encode()
        term_ids = np.column_stack(
            [
                pc.index_in(form, vocabulary_array).fill_null(-1)
                for form in _iter_word_forms(encoded.dictionary)
            ]
        )
        match_positions = np.flatnonzero(
            (term_ids >= 0).any(axis=1)[encoded.indices.to_numpy()]
        )
        doc_indices = np.searchsorted(words.offsets, match_positions, "right") - 1
        matched_ids = term_ids[encoded.indices.to_numpy()[match_positions]]
        doc_term_pairs, counts = np.unique(
            (doc_indices[:, None] << 32 | matched_ids)[matched_ids >= 0],
            return_counts=True,
        )
        offsets = np.searchsorted(doc_term_pairs >> 32, np.arange(len(block) + 1))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": np.diff(words.offsets),
                "terms": to_list_array(
                    (doc_term_pairs & 0xFFFFFFFF).astype(np.int32), offsets
                ),
                "counts": to_list_array(counts.astype(np.int32), offsets),
            }
        )
