from random import Random

import numpy as np
import pytest

from rentlake.llm import queries
from rentlake.llm.arrays import sizes_to_offsets
from rentlake.llm.block_max import BlockMaxIndex, SparseRows
from rentlake.llm.terms import count_terms
from rentlake.llm.toxicity import ToxicitySettings, fit_platt_curve, score_toxicity
from tests.llm.corpora import make_documents_df, generate_text, table
from tests.support import assert_same_rows, collect_rows, read_rows, collect_tuples

# Synthetic words used as placeholders for insults.
INSULTS = ["grubx", "grubxes", "wazzyq"]


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    return SparseRows(
        dense.nonzero()[1], dense[dense > 0], sizes_to_offsets((dense > 0).sum(axis=1))
    )


def generate_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 100)} {' '.join(Random(seed).choices(INSULTS, k=3))}"


@pytest.mark.parametrize(("n_vectors", "k"), [(0, 3), (2, 5), (700, 1), (700, 7)])
def test_nearest_neighbours_match_brute_force(n_vectors, k):
    rng = np.random.default_rng(1)
    vectors, query_vectors = (
        rng.integers(1, 4, (n, 40)) * (rng.random((n, 40)) < 0.06)
        for n in (n_vectors, 200)
    )
    nearest = BlockMaxIndex(to_sparse_rows(vectors / 8), 40, block_size=16).nearest(
        to_sparse_rows(query_vectors / 8), k
    )
    for scores, actual_ids, actual_scores in zip(
        query_vectors @ vectors.T / 64, nearest.numbers, nearest.scores
    ):
        expected_ids = sorted(np.flatnonzero(scores), key=lambda i: -scores[i])[:k]
        assert list(
            zip(actual_ids[actual_scores > 0], actual_scores[actual_scores > 0])
        ) == list(zip(expected_ids, scores[expected_ids]))


def test_index_prunes_blocks_that_cannot_reach_top_k():
    vectors = np.column_stack([np.repeat(np.eye(50), 8, axis=0), np.full(400, 0.1)])
    assert (
        BlockMaxIndex(to_sparse_rows(vectors), 51, block_size=8)
        .nearest(to_sparse_rows(vectors), 5)
        .blocks_read
        == 400
    )


def test_count_terms_matches_whole_words_and_stems(spark):
    term_counts = count_terms(
        make_documents_df(spark, {1: "«Grubx» GRUBXES,grub—gru", 2: ""}),
        ["grub*", "grubx", "gru", "no"],
    )
    assert collect_tuples(term_counts) == [(1, 4, [0, 1, 2], [3, 1, 1]), (2, 0, [], [])]


def test_platt_curve_is_calibrated():
    votes = np.repeat([0.0, 1.0], 1000)
    labels = np.repeat([0, 1, 0, 1], [900, 100, 300, 700])
    slope, intercept = fit_platt_curve(votes, labels)
    assert 1 / (1 + np.exp(-np.array([intercept, slope + intercept]))) == pytest.approx(
        [0.1, 0.7], abs=0.002
    )


def test_flags_frequent_insults_with_evidence_and_ignores_isolated_insult(spark):
    isolated_insult_texts = {
        seed: f"{generate_text(seed, 3000)} grubx" for seed in range(300, 310)
    }
    examples = {
        seed: generate_toxic_text(seed) if seed < 40 else generate_text(seed, 100)
        for seed in range(200)
    } | isolated_insult_texts
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id < 40)}
        for doc_id in [*examples, *examples]
    ]
    labels += [{"doc_id": None, "toxic": 1}, {"doc_id": 50, "toxic": None}]
    toxic_suffix_text = f"{generate_text(7, 5000)} {' '.join(INSULTS * 50)}"
    texts = {
        1: generate_toxic_text(1001),
        2: generate_text(1002, 100),
        3: f"{generate_text(1003, 4000)} grubx",
        4: toxic_suffix_text,
        5: None,
        6: "",
    }

    training_data = make_documents_df(spark, examples), spark.createDataFrame(
        table("labels", labels)
    )
    results = {
        row["doc_id"]: row
        for row in collect_rows(
            score_toxicity(make_documents_df(spark, texts), *training_data)
        )
    }

    assert {doc_id for doc_id, row in results.items() if row["score"] >= 0.3} == {1, 4}
    assert all(0 < row["score"] < 1 for row in results.values())
    assert [neighbour["doc_id"] < 40 for neighbour in results[1]["neighbours"]] == [
        True
    ] * ToxicitySettings.neighbours
    assert results[5]["neighbours"] == results[5]["terms"] == []


def test_learns_repeated_toxic_stem_despite_isolated_use_in_clean_texts(spark):
    def generate_repeated_stem_text(seed: int) -> str:
        return f"{generate_text(seed, 100)} " + " ".join(
            f"grubx{seed}x{suffix}" for suffix in range(4)
        )

    isolated_insult_texts = {
        seed: f"{generate_text(seed, 1500)} grubx" for seed in range(10, 30)
    }
    examples = {
        seed: (
            generate_repeated_stem_text(seed) if seed < 10 else generate_text(seed, 100)
        )
        for seed in range(100)
    } | isolated_insult_texts
    labels = table(
        "labels", ({"doc_id": doc_id, "toxic": int(doc_id < 10)} for doc_id in examples)
    )
    docs = make_documents_df(
        spark,
        {
            1: generate_repeated_stem_text(1001),
            2: f"{generate_text(1002, 1500)} grubx",
            3: generate_text(1003, 100),
        },
    )

    scored_df = score_toxicity(
        docs, make_documents_df(spark, examples), spark.createDataFrame(labels)
    )
    assert collect_tuples(scored_df.filter("score >= 0.3"), "doc_id") == [(1,)]


@pytest.mark.parametrize(("label", "score"), [(None, 0), (0, 0), (1, 1)])
def test_single_class_or_unlabelled_training_data_gives_constant_score(
    spark, label, score
):
    docs = make_documents_df(spark, {1: generate_toxic_text(1), 2: None})
    labels = spark.createDataFrame(table("labels", [{"doc_id": 1, "toxic": label}]))
    assert collect_tuples(score_toxicity(docs, docs, labels), "score") == [
        (score,),
        (score,),
    ]


def test_held_out_recall_and_precision_without_label_leakage(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(medium_dir, "labels")
    }
    report = collect_rows(queries.toxicity(spark, medium_dir))
    outcomes = [
        (true_labels[row["doc_id"]], row["predicted"])
        for row in report
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.6 * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((0, 1)))

    docs, labels = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    rescored_df = score_toxicity(
        docs.repartition(5), docs.filter(~queries.is_held_out()), labels
    )
    assert_same_rows(
        rescored_df.select("doc_id", "score"),
        ({"doc_id": r["doc_id"], "score": r["score"]} for r in report),
    )
