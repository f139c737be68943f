import corpus_pipeline
from rentlake.llm.queries import read_table
from rentlake.scratch import materialize
from tests.llm.corpora import (
    make_document_rows,
    replace_words,
    generate_text,
    write_corpus,
)
from tests.support import collect_tuples


def collect_doc_ids(df) -> set[int]:
    return {doc_id for (doc_id,) in collect_tuples(df, "doc_id")}


def test_stages_drop_expected_documents_and_pack_the_rest(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(100)}
    # 'grubx' is a placeholder for an insult.
    toxic_texts = {
        doc_id: f"{generate_text(doc_id, 100)} grubx grubx"
        for doc_id in range(100, 130)
    }
    benchmark_text = generate_text(900, 30)
    injected_texts = {
        200: clean_texts[1].upper(),
        201: replace_words(clean_texts[2], 50),
        202: f"{generate_text(202, 80)} {benchmark_text}",
        203: None,
    }
    data_dir = write_corpus(
        tmp_path,
        documents=make_document_rows(clean_texts | toxic_texts | injected_texts),
        labels=[
            {"doc_id": doc_id, "toxic": int(doc_id in toxic_texts)}
            for doc_id in range(20, 120)
        ],
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )

    docs = read_table(spark, data_dir)
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
        )
        dropped_ids[name], docs = (
            collect_doc_ids(docs) - collect_doc_ids(filtered_df),
            filtered_df,
        )

    assert dropped_ids == {
        "toxicity": set(toxic_texts),
        "exact_dedup": {1},
        "near_dedup": {201},
        "decontamination": {202},
    }
    assert collect_doc_ids(corpus_pipeline.run(spark, data_dir)) == collect_doc_ids(
        docs
    )
