"""Score toxicity with a k-nearest-neighbours vote over labelled examples, returning the neighbours as evidence.

With a full vocabulary, a text's nearest examples are those on the same topic, because a few offensive words barely
affect its vector. The TF-IDF vectors therefore have one dimension per discriminative term, selected using the
labels, plus one for text length. Cosine similarity then reflects which of these terms two texts use, and how densely.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.llm.arrays import (
    split_batch_by_weight,
    to_list_array,
    numbers,
    sizes_to_offsets,
    offsets_to_row_indices,
)
from rentlake.llm.block_max import BlockMaxIndex, SparseRows
from rentlake.llm.corpus import BroadcastModel, select_document_texts
from rentlake.llm.joins import broadcast_if_small
from rentlake.llm.terms import count_terms, select_terms
from rentlake.operators.sizing import repartition_small_scan
from rentlake.scratch import materialize

_SCORE_SCHEMA = (
    "doc_id bigint, score double, vote double, terms array<string>, "
    "neighbours array<struct<doc_id: bigint, cosine: double, toxic: int>>"
)
# Keeps the inverse-distance weight of an identical example finite.
_MIN_DISTANCE = 0.01
_QUERY_BLOCK_TERMS = 8192


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for example sampling, term selection and k-NN voting.

    The index holds at most `max_examples` distinct labelled texts, sampled by hash, and `max_terms` terms.
    Exceeding `max_postings`, the limit on index size, raises an error. The default `min_evidence` corresponds to
    the 0.1% significance level. In the text length dimension, `words_per_term` words have the same weight as one
    occurrence of a term that appears in every document.
    """

    neighbours: int = 9
    max_examples: int = 20_000
    max_terms: int = 2_000
    min_evidence: float = 10.83
    min_precision: float = 0.5
    words_per_term: float = 25.0
    max_postings: int = 2_000_000


@dataclass(frozen=True)
class _KnnModel:
    """The indexed examples and the logistic calibration curve that maps their vote to a probability."""

    vocabulary: list[str]
    weights: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    plain_vote: float
    neighbours: int
    curve: tuple[float, float] = (0.0, 0.0)


def score_toxicity(
    documents: DataFrame,
    labelled_documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Return each document's calibrated `score`, raw `vote`, discriminative `terms` and nearest `neighbours`.

    Training examples are the `labelled_documents` with a `toxic` value of 0 or 1 in `labels`. If a document has
    several labels, the maximum is used. Document frequencies are computed over all `documents`. Votes are weighted
    by inverse cosine distance and calibrated with Platt scaling, fitted on the examples' leave-one-out votes.

    A text with no discriminative terms, such as a null or empty one, has no neighbours. Its vote is the mean label
    of the examples that also have no terms. Unless both classes have examples, every score is the fraction of toxic
    examples, or 0 if there are none. Long texts are not truncated, and ties between neighbours are broken
    deterministically. Rows with a null id are dropped, rows are deduplicated by id, other columns are ignored, and
    empty input returns no rows.
    """
    examples_df = _sample_examples(labelled_documents, labels, settings.max_examples)
    vocabulary = select_terms(
        repartition_small_scan(examples_df),
        settings.max_terms,
        settings.min_evidence,
        settings.min_precision,
    )
    term_counts_df = materialize(
        count_terms(
            repartition_small_scan(select_document_texts(documents)), vocabulary
        )
    )
    weights = np.append(
        _compute_idf(term_counts_df, len(vocabulary)), 1 / settings.words_per_term
    )
    training_df = materialize(
        count_terms(repartition_small_scan(examples_df), vocabulary).join(
            examples_df.drop("text"), "doc_id"
        )
    )
    model = _index_examples(training_df, vocabulary, weights, settings)
    calibration_table = (
        _score_documents(training_df, model, leave_one_out=True)
        .join(training_df, "doc_id")
        .select("vote", "label")
        .toArrow()
    )
    votes, true_labels = numbers(
        calibration_table.sort_by([("vote", "ascending"), ("label", "ascending")]),
        "vote",
        "label",
    )
    return _score_documents(
        term_counts_df,
        replace(model, curve=fit_platt_curve(votes, true_labels)),
        leave_one_out=False,
    )


def fit_platt_curve(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept of a logistic curve from votes to labels, with smoothed targets (Platt, 1999)."""
    n_toxic = labels.sum()
    n_clean = len(labels) - labels.sum()
    if not (n_toxic and n_clean):
        return 0.0, np.inf if n_toxic else -np.inf
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = _logistic(features @ coefficients)
        hessian = (features.T * (predicted * (1 - predicted))) @ features
        step = np.linalg.lstsq(hessian, features.T @ (targets - predicted))[0]
        coefficients += step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(coefficients.tolist())


def _sample_examples(
    labelled_documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample examples as `doc_id`, `text`, `label` and `draw` (the text hash), deduplicated by hash and label."""
    valid_labels_df = labels.select(
        F.col("doc_id").cast("bigint"), F.col("toxic").cast("int")
    ).filter(F.col("toxic").isin(0, 1))
    texts_df = select_document_texts(labelled_documents)
    hashed_df = texts_df.select("doc_id", F.xxhash64("text").alias("draw"))
    joined_df = hashed_df.join(
        valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("label")), "doc_id"
    )
    deduplicated_df = joined_df.groupBy("draw", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    sampled_df = materialize(
        deduplicated_df.orderBy("draw", "label").limit(max_examples)
    )
    return materialize(texts_df.join(broadcast_if_small(sampled_df), "doc_id"))


def _compute_idf(term_counts_df: DataFrame, n_terms: int) -> np.ndarray:
    doc_freq = np.zeros(n_terms)
    for term_id, n_documents in (
        term_counts_df.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        doc_freq[term_id] = n_documents
    return 1 + np.log((1 + term_counts_df.count()) / (1 + doc_freq))


def _index_examples(
    training_df: DataFrame,
    vocabulary: list[str],
    weights: np.ndarray,
    settings: ToxicitySettings,
) -> _KnnModel:
    has_no_terms = F.size("terms") == 0
    default_vote, n_postings = training_df.select(
        F.avg(F.when(has_no_terms, F.col("label"))), F.sum(F.size("terms"))
    ).first()
    if (n_postings or 0) > settings.max_postings:
        raise ValueError(
            f"The examples have {n_postings} postings. Take fewer examples or terms, or allow more."
        )
    # All examples without terms have the same vector, so only the first few can ever be neighbours.
    no_terms_sample_df = (
        training_df.filter(has_no_terms & (F.col("n_words") > 0))
        .orderBy("draw", "label")
        .limit(settings.neighbours + 1)
    )
    examples_table = (
        training_df.filter(~has_no_terms).union(no_terms_sample_df).toArrow()
    )
    doc_ids, labels, text_hashes = numbers(examples_table, "doc_id", "label", "draw")
    vectors = _build_tfidf_vectors(examples_table, weights)
    # Sort by highest-weighted term, then by its weight, so that similar examples share index blocks.
    top_term_indices = np.lexsort(
        (vectors.values, offsets_to_row_indices(vectors.offsets))
    )[vectors.offsets[1:] - 1]
    order = np.lexsort(
        (
            labels,
            text_hashes,
            vectors.values[top_term_indices],
            vectors.columns[top_term_indices],
        )
    )
    index = BlockMaxIndex(vectors.take(order), len(weights))
    return _KnnModel(
        vocabulary,
        weights,
        index,
        doc_ids[order],
        labels[order],
        default_vote or 0.0,
        settings.neighbours,
    )


def _build_tfidf_vectors(
    term_counts: pa.Table | pa.RecordBatch, weights: np.ndarray
) -> SparseRows:
    """Build L2-normalized TF-IDF vectors for documents with at least one word. Text length is the last dimension."""
    offsets = sizes_to_offsets(pc.list_value_length(term_counts["terms"]).to_numpy())
    term_ids, counts = (
        pc.list_flatten(term_counts[name]).to_numpy() for name in ("terms", "counts")
    )
    columns = np.insert(term_ids, offsets[1:], len(weights) - 1)
    values = (
        np.insert(counts.astype(float), offsets[1:], term_counts["n_words"].to_numpy())
        * weights[columns]
    )
    offsets += np.arange(len(offsets))
    norms = np.sqrt(np.add.reduceat(values**2, offsets[:-1]))
    return SparseRows(columns, values / norms[offsets_to_row_indices(offsets)], offsets)


def _score_documents(
    term_counts_df: DataFrame, model: _KnnModel, leave_one_out: bool
) -> DataFrame:
    broadcast_model = BroadcastModel(term_counts_df.sparkSession, model)
    return repartition_small_scan(term_counts_df).mapInArrow(
        partial(_score_batches, broadcast_model, leave_one_out), _SCORE_SCHEMA
    )


def _score_batches(
    shared: BroadcastModel, leave_one_out: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = shared.load()
    for batch in batches:
        for block in split_batch_by_weight(
            batch, batch["terms"].value_lengths().to_numpy() + 1, _QUERY_BLOCK_TERMS
        ):
            yield _score_block(model, leave_one_out, block)


def _score_block(
    model: _KnnModel, leave_one_out: bool, block: pa.RecordBatch
) -> pa.RecordBatch:
    n_terms = block["terms"].value_lengths().to_numpy()
    query_indices = np.flatnonzero(n_terms)
    nearest = model.index.nearest(
        _build_tfidf_vectors(block.take(query_indices), model.weights),
        model.neighbours + leave_one_out,
    )
    is_neighbour = nearest.scores > 0
    if leave_one_out:
        is_neighbour &= (
            model.doc_ids[nearest.numbers]
            != block["doc_id"].to_numpy()[query_indices, None]
        )
        is_neighbour &= is_neighbour.cumsum(axis=1) <= model.neighbours
    doc_indices = query_indices[is_neighbour.nonzero()[0]]
    example_indices = nearest.numbers[is_neighbour]
    similarities = nearest.scores[is_neighbour]

    vote_weights = 1 / (1 - similarities + _MIN_DISTANCE)
    total_weights = np.bincount(doc_indices, vote_weights, len(block))
    toxic_weights = np.bincount(
        doc_indices, vote_weights * model.labels[example_indices], len(block)
    )
    votes = np.divide(
        toxic_weights,
        total_weights,
        out=np.full(len(block), model.plain_vote),
        where=total_weights > 0,
    )
    neighbour_fields = [
        model.doc_ids[example_indices],
        similarities,
        model.labels[example_indices],
    ]
    terms = pa.array(model.vocabulary, pa.string()).take(block["terms"].flatten())
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "score": _logistic(model.curve[0] * votes + model.curve[1]),
            "vote": votes,
            "terms": to_list_array(terms, sizes_to_offsets(n_terms)),
            "neighbours": to_list_array(
                pa.StructArray.from_arrays(
                    neighbour_fields, ["doc_id", "cosine", "toxic"]
                ),
                sizes_to_offsets(np.bincount(doc_indices, minlength=len(block))),
            ),
        }
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
