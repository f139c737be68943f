"""Build packed training sequences from raw documents after removing toxic, duplicate and contaminated text.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and `benchmark` tables.
Filter stages return the retained documents with all input columns unchanged, regardless of column names. In every
stage, null text is treated as empty, long text is not truncated, rows with a null `doc_id` are ignored, rows with
the same `doc_id` count once, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.corpus import exclude_documents
from rentlake.llm.decontamination import find_contamination
from rentlake.llm.exact_dedup import find_exact_duplicates
from rentlake.llm.near_dedup import NearDuplicateRule, find_near_duplicate_groups
from rentlake.llm.queries import (
    TOXICITY_THRESHOLD,
    is_held_out,
    build_packing_plan,
    read_table,
)
from rentlake.llm.toxicity import score_toxicity
from rentlake.scratch import ScratchTables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic using the labelled examples in `sf_dir`.

    Documents with no informative terms are kept, even if the toxic class prior alone would reach the threshold.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    scored = score_toxicity(docs, read_table(spark, sf_dir), labels)
    return exclude_documents(
        docs,
        scored.filter((F.col("score") >= TOXICITY_THRESHOLD) & (F.size("terms") > 0)),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. One empty document is kept."""
    groups = find_exact_duplicates(docs, keep="largest", ignore_ascii_case=True)
    return exclude_documents(docs, groups.filter(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% five-word shingle overlap). Texts with no words are kept."""
    groups = find_near_duplicate_groups(
        docs, NearDuplicateRule(threshold=0.8, shingle_words=5)
    )
    return exclude_documents(docs, groups.filter(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    contamination = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )
    return exclude_documents(docs, contamination.filter(F.size("hit_words") > 0))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 1024-token sequences, returning one row per chunk. Empty text yields only its end token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage to read."""
    scratch = ScratchTables(spark)
    docs = read_table(spark, sf_dir)
    previous_outputs = []
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
        scratch.free(*previous_outputs)
        previous_outputs = [docs]
    return docs
