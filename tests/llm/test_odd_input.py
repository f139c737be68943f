"""Test that every operator and stage handles duplicate rows, null IDs, conflicting column names and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from rentlake.llm.decontamination import find_contamination
from rentlake.llm.exact_dedup import find_exact_duplicates
from rentlake.llm.language import LanguageModel
from rentlake.llm.near_dedup import find_near_duplicate_groups
from rentlake.llm.packing import chunk_documents, pack_examples
from rentlake.llm.queries import read_table
from rentlake.llm.secret_scan import BlobScanLog
from rentlake.llm.sharding import write_hilbert_shards
from rentlake.llm.substring_dedup import deduplicate_substrings
from rentlake.llm.tokens import Vocabulary
from rentlake.llm.toxicity import score_toxicity
from rentlake.llm.training_order import write_training_order
from rentlake.scratch import materialize, create_scratch_folder
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, make_dirty_documents
from tests.support import assert_same_rows, get_selected_names


def training_order(spark, docs, _):
    return write_training_order(
        docs, create_scratch_folder(spark, "test"), Vocabulary.load(), "key"
    ).index(spark)


def sharding(spark, docs, _):
    dimensions = {
        "lang": F.col("lang"),
        "size": F.length("text"),
        "unknown": F.col("n_chars"),
    }
    sharded_df = write_hilbert_shards(
        docs, create_scratch_folder(spark, "test"), dimensions, 4
    ).rows()
    return sharded_df.select("document.doc_id", "document.text", "shard", "slot")


OPERATORS = {
    "training_order": training_order,
    "secret_scan": lambda spark, docs, _: BlobScanLog(
        spark, f"{create_scratch_folder(spark, 'test')}/ledger"
    ).scan(docs),
    "toxicity": lambda spark, docs, data_dir: score_toxicity(
        docs, docs, read_table(spark, data_dir, "labels")
    ),
    "decontamination": lambda spark, docs, data_dir: find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ),
    "exact_dedup": lambda _, docs, __: find_exact_duplicates(docs),
    "near_dedup": lambda _, docs, __: find_near_duplicate_groups(docs),
    "sharding": sharding,
    "language": lambda _, docs, __: LanguageModel.fit(docs).identify(docs),
    "packing": lambda _, docs, __: pack_examples(
        chunk_documents(docs, Vocabulary.load())
    ),
    "substring_dedup": lambda _, docs, __: deduplicate_substrings(docs),
    **{f"stage_{name}": stage for name, stage in STAGES},
}


@pytest.fixture(scope="module")
def results(spark, odd_corpus, request):
    """Yield futures for clean, dirty and empty input. Small jobs leave most cores idle, so they run concurrently."""
    clean_df = read_table(spark, odd_corpus)
    inputs = [
        clean_df,
        materialize(make_dirty_documents(clean_df)),
        materialize(clean_df.limit(0)),
    ]

    @inheritable_thread_target(spark)
    def run_operator(name, docs):
        return OPERATORS[name](spark, docs, odd_corpus).toArrow()

    pool = ThreadPoolExecutor(4)
    names = get_selected_names(
        request, test_untidy_rows_change_nothing_and_no_rows_give_none
    )
    yield {
        name: [pool.submit(run_operator, name, docs) for docs in inputs]
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", OPERATORS)
def test_untidy_rows_change_nothing_and_no_rows_give_none(results, name):
    clean_result, dirty_result, empty_result = (
        future.result() for future in results[name]
    )
    assert clean_result.num_rows > 0
    assert dirty_result.column_names in (
        clean_result.column_names,
        clean_result.column_names + CONFLICTING_COLUMN_NAMES,
    )
    assert_same_rows(
        dirty_result.select(clean_result.column_names), clean_result.to_pylist()
    )
    assert (empty_result.num_rows, empty_result.column_names) == (
        0,
        clean_result.column_names,
    )
