"""Identify a text's language by selecting the compression model that encodes it in the fewest bits."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.llm.arrays import factorize, numbers, iter_text_blocks
from rentlake.llm.corpus import BroadcastModel, select_document_texts
from rentlake.llm.joins import broadcast_if_small
from rentlake.llm.ppm import MAX_ORDER, ContextTree, byte_grams
from rentlake.operators.relational import top_n_per_group
from rentlake.operators.sizing import repartition_small_scan
from rentlake.scratch import materialize

UNDETERMINED = "und"
_RESULT_SCHEMA = "doc_id bigint, lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one context tree per language."""

    order: int
    trees: dict[str, ContextTree]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        order: int = 4,
        texts_per_language: int = 3_000,
        max_grams: int = 1_000_000,
    ) -> "LanguageModel":
        """Train the model by counting byte n-grams in documents labelled with a `lang`.

        Each language is trained on at most `texts_per_language` distinct, untruncated texts, sampled by hash so
        duplicates count once. The trees keep each language's most frequent highest-order n-grams, up to `max_grams`
        in total, which bounds the data collected and broadcast. Rows without a language or text are ignored.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")
        texts = (
            select_document_texts(labelled, F.col("lang").cast("string"))
            .dropna(subset="lang")
            .filter(F.col("text") != "")
        )
        sample_ids = _sample_texts(texts, texts_per_language)
        sample = repartition_small_scan(texts).join(
            broadcast_if_small(sample_ids.select("doc_id")), "doc_id", "left_semi"
        )
        partial_counts = sample.mapInArrow(
            partial(_count_grams, order), "lang string, gram bigint, seen bigint"
        )
        counts = partial_counts.groupBy("lang", "gram").agg(F.sum("seen").alias("seen"))
        grams_per_language = max_grams // max(
            sample_ids.select("lang").distinct().count(), 1
        )
        if not grams_per_language:
            raise ValueError("There are more languages than max_grams.")
        top_grams = _select_top_grams(materialize(counts), grams_per_language).toArrow()
        trees = {
            language: ContextTree(
                *numbers(
                    top_grams.filter(pc.field("lang") == language), "gram", "seen"
                ),
                order,
            )
            for language in sorted(top_grams["lang"].unique().to_pylist())
        }
        return cls(order, trees)

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return each document's `lang_pred`, its probability under a uniform prior (`score`) and `bits_per_byte`.

        Texts are scored in full, and ties go to the language whose name sorts first. Texts that are null, empty or
        contain no letters are labelled 'und' with score 0 and null `bits_per_byte`, as is every text if the model
        has no languages. Rows with a null id are dropped, duplicate ids count once, other columns are not read, and
        empty input yields no rows.
        """
        broadcast_trees = BroadcastModel(documents.sparkSession, self.trees)
        return repartition_small_scan(select_document_texts(documents)).mapInArrow(
            partial(_identify_languages, broadcast_trees, self.order), _RESULT_SCHEMA
        )


def code_lengths(trees: list[ContextTree], order: int, texts: pa.Array) -> np.ndarray:
    """Return code lengths in bits per text (rows) and tree (columns), looking up each distinct n-gram only once."""
    grams, offsets = byte_grams(texts, order)
    gram_indices, unique_grams = factorize(grams)
    sort_order = np.argsort(unique_grams)
    has_bytes = np.diff(offsets) > 0
    bits = np.zeros((len(texts), len(trees)))
    gram_bits = np.empty(len(unique_grams))
    for column, tree in enumerate(trees):
        gram_bits[sort_order] = tree.code_lengths(unique_grams[sort_order])
        bits[has_bytes, column] = np.add.reduceat(
            gram_bits[gram_indices], offsets[:-1][has_bytes]
        )
    return bits


def _sample_texts(texts: DataFrame, limit: int) -> DataFrame:
    """Return the `lang` and `doc_id` of the `limit` distinct texts with the lowest hashes in each language.

    Common languages are first downsampled to slightly more than `limit`, so no single task receives all their rows.
    """
    uniform_hash = (F.xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    distinct = materialize(
        texts.groupBy("lang", uniform_hash).agg(F.min("doc_id").alias("doc_id"))
    )
    with_counts = distinct.join(materialize(distinct.groupBy("lang").count()), "lang")
    downsampled = with_counts.filter(
        F.col("draw") * F.col("count") <= limit + 6 * math.sqrt(limit) + 30
    )
    return materialize(top_n_per_group(downsampled, ["lang"], ["draw"], limit))


def _select_top_grams(counts: DataFrame, limit: int) -> DataFrame:
    """Select up to `limit` of the most frequent n-grams per language. Ties are kept or dropped together."""
    histogram = counts.groupBy("lang", "seen").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("seen"))
    )
    within_limit = histogram.withColumn("grams", cumulative_count).filter(
        F.col("grams") <= limit
    )
    min_counts = materialize(
        within_limit.groupBy("lang").agg(F.min("seen").alias("floor"))
    )
    return (
        counts.join(min_counts, "lang")
        .filter(F.col("seen") >= F.col("floor"))
        .drop("floor")
    )


def _count_grams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        for language in block["lang"].unique():
            grams, _ = byte_grams(
                block["text"].filter(pc.equal(block["lang"], language)), order
            )
            distinct, counts = np.unique(grams, return_counts=True)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(distinct)),
                    "gram": distinct,
                    "seen": counts,
                }
            )


def _identify_languages(
    shared: BroadcastModel, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trees = shared.load()
    labels = pa.array([*trees, UNDETERMINED])
    for block in iter_text_blocks(batches):
        # Add a sentinel column for 'und' with a code length greater than that of any real language.
        bits = np.pad(
            code_lengths(list(trees.values()), order, block["text"]),
            ((0, 0), (0, 1)),
            constant_values=1e300,
        )
        has_letter = pc.match_substring_regex(block["text"], r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_index = np.where(has_letter, bits.argmin(axis=1), len(trees))
        min_bits = bits.min(axis=1)
        is_undetermined = best_index == len(trees)
        n_bytes = np.maximum(pc.binary_length(block["text"]).to_numpy(), 1)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "lang_pred": labels.take(best_index),
                "score": np.where(
                    is_undetermined,
                    0,
                    1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
                ),
                "bits_per_byte": pa.array(min_bits / n_bytes, mask=is_undetermined),
            }
        )
