"""Builders for small test corpora. All text is synthetic."""

from collections.abc import Iterable, Mapping
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Texts = Mapping[int, str | None]

SYLLABLES = {
    "aa": "ka lo mi nu ta re si vo".split(),
    "bb": "sch tz ung ei pf ach ber ü".split(),
}
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "blob bucket count curve digest document draw first group ids kept keys label length n_words offset part place "
    "pool prompt rank root row run score sequence_id shard size slot spans start token toxic words _slice"
).split()


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    """Generate random text that is unlikely to contain repeated multi-word sequences."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_words(text: str, *indices: int, mark: str = "x") -> str:
    """Replace the words at the given indices with placeholders prefixed by `mark`."""
    return " ".join(
        f"{mark}{i}" if i in indices else word for i, word in enumerate(text.split())
    )


EDGE_CASE_TEXTS: Texts = {
    -(2**63): generate_text(1, 45),
    -1: None,
    0: "",
    1: " \t\n\v\f\r",
    2: None,
    3: "Two words",
    4: "two\nWORDS",
    5: "ÀÉ İ ſ \u212a 😀 no\xa0break\x1c\x85 nul\x00here",
    6: "àé İ ſ \u212a 😀 no\xa0break\x1c\x85 nul\x00here",
    7: "12 345 !?",
    8: "la " * 90,
    9: generate_text(2, 30_000),
    10: "z" * 70_000,
    11: generate_text(1, 45).upper(),
    12: f"{generate_text(3, 25)}  \n\n {generate_text(3, 25)} <|endoftext|> it's  \u2003 done ",
    2**63 - 1: generate_text(1, 45),
}


def table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), SCHEMAS[name])


def make_document_rows(texts: Texts) -> list[dict]:
    """Build `documents` rows from the texts, including nulls in each metadata column."""
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": ["aa", "bb", None][doc_id % 3],
            "source": ["s", None][doc_id % 2],
        }
        for doc_id, text in texts.items()
    ]


def make_documents_df(spark: SparkSession, texts: Texts) -> DataFrame:
    return spark.createDataFrame(table("documents", make_document_rows(texts)))


def make_dirty_documents(df: DataFrame) -> DataFrame:
    """Add an exact duplicate, a null-text copy and a null-ID copy of each row, plus columns with conflicting names."""
    null_text_df = df.withColumn("text", F.lit(None).cast("string"))
    null_id_df = df.withColumn("doc_id", F.lit(None).cast("bigint"))
    duplicated_df = null_text_df.union(df).union(null_id_df).union(df).coalesce(4)
    return duplicated_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def write_corpus(output_dir: Path, **tables: Iterable[dict]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_texts(data_dir: str) -> Texts:
    documents = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))
