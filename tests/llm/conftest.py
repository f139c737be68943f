import pytest

from rentlake.llm.tokens import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    benchmark_texts = [
        None,
        "",
        "?!",
        "two, Words",
        "la",
        generate_text(3, 12),
        generate_text(3, 12),
        generate_text(1, 45),
        "ÀÉ İ",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=make_document_rows(EDGE_CASE_TEXTS),
        labels=[
            {"doc_id": doc_id, "toxic": [0, 1, None][doc_id % 3]}
            for doc_id in EDGE_CASE_TEXTS
        ],
        benchmark=[
            {"item_id": 5 + i, "text": text} for i, text in enumerate(benchmark_texts)
        ],
    )


@pytest.fixture(scope="session", params=["small_dir", "odd_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()
