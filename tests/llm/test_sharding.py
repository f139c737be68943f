import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlake.llm import queries
from rentlake.llm.hilbert import hilbert_index
from rentlake.llm.sharding import write_hilbert_shards
from tests.llm.corpora import read_texts
from tests.support import collect_rows, collect_tuples


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_query_distributes_all_documents_evenly_across_shards(spark, corpus_dir):
    rows = collect_rows(queries.hilbert_shards(spark, corpus_dir))
    contents = {
        doc_id: (text or "").encode() for doc_id, text in read_texts(corpus_dir).items()
    }
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(
        (doc_id, len(content) + 8, zlib.crc32(content))
        for doc_id, content in contents.items()
    )
    counts = Counter(row["shard"] for row in rows)
    assert np.ptp([counts[shard] for shard in range(24)]) <= 1
    assert {(row["shard"], row["slot"]) for row in rows} == {
        (n, slot) for n in range(24) for slot in range(counts[n])
    }


def test_rows_follow_hilbert_order_of_ranks_despite_skew(spark, tight_limits, tmp_path):
    skewed_column = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 11 > 0, F.format_string("é%d", F.col("id") % 17)
    )
    df = (
        spark.range(0, 500, 1, 7)
        .select("id", skewed_column, F.hash("id") / 7)
        .toDF("doc_id", "a", "b")
    )
    shards = write_hilbert_shards(
        df, str(tmp_path), {"a": F.col("a"), "b": F.col("b")}, 3, 3, rows_per_file=40
    )

    ids, *columns = zip(*collect_tuples(df))
    sort_keys = [
        [(value is not None, value or 0) for value in column] for column in columns
    ]
    cells = [
        [sorted(column).index(value) * 8 // 500 for value in column]
        for column in sort_keys
    ]
    expected = [doc_id for _, doc_id in sorted(zip(hilbert_index(cells, 3), ids))]
    assert [
        row[2]
        for row in collect_tuples(shards.rows(), "shard", "slot", "document.doc_id")
    ] == expected
    assert (
        len(shards.rows().inputFiles())
        == shards.bounds().filter("n_rows <= 40").count()
        == 15
    )


def test_filter_on_any_dimension_prunes_most_files(spark, tmp_path):
    df = spark.range(4096).select(F.col("id").alias("doc_id"))
    shards = write_hilbert_shards(
        df,
        str(tmp_path),
        {"x": F.expr("doc_id % 64"), "y": F.expr("doc_id DIV 64")},
        16,
    )
    assert (
        shards.files_within(x=(3, 9)).count()
        == shards.files_within(y=(50, 60)).count()
        == 4
    )
    assert shards.rows_within(x=(3, 20), y=(50, 60)).count() == 18 * 11
