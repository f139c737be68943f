import math
from random import Random

import pytest

from rentlake.llm import decontamination
from rentlake.llm.decontamination import find_contamination
from tests.llm.corpora import make_documents_df, replace_words, generate_text, table
from tests.support import assert_same_rows, collect_tuples


def make_benchmark_df(spark, *items: tuple):
    return spark.createDataFrame(
        table(
            "benchmark", [{"item_id": item_id, "text": text} for item_id, text in items]
        )
    )


def brute_force_contamination(
    texts: dict, items: list, window_size: int, shingle_size: int, containment: float
):
    for doc_id, text in texts.items():
        words, hit_words, item_ids = text.split(), set(), set()
        for item_id, item in items:
            length = min(window_size, len(item.split()))
            width = min(shingle_size, length)
            for item_start in range(len(item.split()) - length + 1):
                item_words, offsets = item.split()[item_start:], range(
                    length - width + 1
                )
                for start in range(len(words) - length + 1):
                    overlap = sum(
                        item_words[i : i + width]
                        == words[start + i : start + i + width]
                        for i in offsets
                    )
                    if overlap >= math.ceil(containment * len(offsets)):
                        hit_words.update(range(start, start + length))
                        item_ids.add(item_id)
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "hit_words": sorted(hit_words),
            "item_ids": sorted(item_ids),
        }


@pytest.mark.parametrize(("shingle", "containment"), [(4, 1.0), (1, 0.75), (2, 0.5)])
def test_filters_have_no_false_negatives_on_frequent_words(
    spark, tight_limits, shingle, containment
):
    rng = Random(shingle)
    texts = {
        doc_id: " ".join(rng.choices("abcd", k=rng.randint(0, 40)))
        for doc_id in range(60)
    }
    items = [
        (item_id, " ".join(rng.choices("abcd", k=3 + item_id))) for item_id in range(9)
    ]
    result_df = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, *items),
        6,
        shingle,
        containment,
    )
    assert_same_rows(
        result_df, brute_force_contamination(texts, items, 6, shingle, containment)
    )


def test_match_requires_ten_consecutive_words_ignoring_case_and_punctuation(spark):
    item = generate_text(1, 14)
    texts = {
        1: f"{generate_text(2, 20_000)} {item.upper().replace(' ', ', ')}",
        2: replace_words(item, 9),
        3: replace_words(item, 10),
        4: " ".join(reversed(item.split())),
        5: generate_text(3, 10),
    }
    result_df = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, (7, item), (7, item), (None, generate_text(3, 10))),
    )
    assert collect_tuples(result_df, "doc_id", "hit_words", "item_ids") == [
        (1, list(range(20_000, 20_014)), [7]),
        (2, [], []),
        (3, list(range(10)), [7]),
        (4, [], []),
        (5, list(range(10)), []),
    ]


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    codes = [*range(0x100), 0x2003, 0x212A, 0x1F600]
    separators = {
        *range(0x30),
        *range(0x3A, 0x41),
        *range(0x5B, 0x61),
        *range(0x7B, 0x80),
    }
    texts = {code: "{0}Ab{0}{0}cD{0}".format(chr(code)) for code in codes}
    result_df = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, (7, "ab cd"))
    )
    assert collect_tuples(result_df) == [
        (code, 2, [0, 1], [7]) if code in separators else (code, 1, [], [])
        for code in codes
    ]


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        make_documents_df(spark, {1: "a b", 2: None}), make_benchmark_df(spark)
    )
    assert collect_tuples(result_df) == [(1, 2, [], []), (2, 0, [], [])]


def test_plans_avoid_python_udfs_rdds_and_cross_joins(
    spark, small_dir, monkeypatch, capsys
):
    def explain_and_materialize(df, original_materialize=decontamination.materialize):
        df.explain()
        return original_materialize(df)

    monkeypatch.setattr(decontamination, "materialize", explain_and_materialize)
    monkeypatch.setattr(
        type(spark.range(0)),
        "rdd",
        property(lambda _: pytest.fail("An RDD was asked for.")),
    )
    tables = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    find_contamination(*tables).explain()
    plans = capsys.readouterr().out
    assert "Join" in plans
    assert not any(
        node in plans
        for node in (
            "Python",
            "Arrow",
            "Pandas",
            "Cartesian",
            "NestedLoop",
            "ExistingRDD",
        )
    )
