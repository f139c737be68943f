"""Predefined reports built on the corpus operators. Each takes `(spark, data_dir)` and covers all of `documents`.

Files are written to a scratch folder. Call the operator directly to keep them or to get texts and spans instead of digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.decontamination import find_contamination
from rentlake.llm.exact_dedup import find_exact_duplicates
from rentlake.llm.language import LanguageModel
from rentlake.llm.near_dedup import NearDuplicateRule, find_near_duplicate_groups
from rentlake.llm.packing import SequenceLimits, chunk_documents, pack_examples
from rentlake.llm.secret_rules import BASE_RULES
from rentlake.llm.secret_scan import BlobScanLog
from rentlake.llm.sharding import write_hilbert_shards
from rentlake.llm.substring_dedup import deduplicate_substrings
from rentlake.llm.tokens import Vocabulary
from rentlake.llm.toxicity import score_toxicity
from rentlake.llm.training_order import write_training_order
from rentlake.scratch import create_scratch_folder

TOXICITY_THRESHOLD = 0.3
PACKING_LIMITS = SequenceLimits(tokens=1024, segments=64, loss_tokens=1024)
PACKING_END_ID = 0
_RECORD_HEADER_BYTES = 8


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read `<table>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set, which is excluded from training and used for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled binary shards and return each sequence's position, checksum and documents."""
    root = create_scratch_folder(spark, "training-order")
    return write_training_order(
        read_table(spark, data_dir), root, Vocabulary.load(), key="epoch-0"
    ).index(spark)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end`, with counts and a digest for the three base kinds."""
    scanned_df = BlobScanLog(
        spark, f"{create_scratch_folder(spark, 'secrets')}/ledger"
    ).scan(read_table(spark, data_dir))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score with the contributing terms and labelled neighbours."""
    documents_df = read_table(spark, data_dir)
    scored_df = score_toxicity(
        documents_df,
        documents_df,
        read_table(spark, data_dir, "labels").filter(~is_held_out()),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "terms",
        "neighbours",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and summarize the matching items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark"), window=10
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, ignoring ASCII case. The largest (newest) id is kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir), keep="largest", ignore_ascii_case=True
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking texts that share 85% of their five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir), NearDuplicateRule(threshold=0.85, shingle_words=5)
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 24 shards with balanced row counts, clustered by language, source and size, and list their contents."""
    size = (
        F.coalesce(F.octet_length("text").cast("bigint"), F.lit(0))
        + _RECORD_HEADER_BYTES
    )
    dimensions = {"lang": F.col("lang"), "source": F.col("source"), "size": size}
    shards = write_hilbert_shards(
        read_table(spark, data_dir),
        create_scratch_folder(spark, "shards"),
        dimensions,
        24,
    )
    return shards.rows().select(
        "document.doc_id",
        "keys.size",
        F.crc32(F.coalesce("document.text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained on the documents outside the holdout set."""
    documents_df = read_table(spark, data_dir)
    predictions_df = LanguageModel.fit(documents_df.filter(~is_held_out())).identify(
        documents_df
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk when packed into 1024-token sequences."""
    return build_packing_plan(read_table(spark, data_dir))


def build_packing_plan(documents_df: DataFrame) -> DataFrame:
    """Pack the given documents into 1024-token sequences and return each chunk's position and checksum."""
    chunks_df = chunk_documents(
        documents_df, Vocabulary.load(end_id=PACKING_END_ID), PACKING_LIMITS
    )
    packed_df = pack_examples(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), PACKING_LIMITS
    )
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document as repeats of earlier 20-word passages, and hash the remaining text."""
    deduplicated_df = deduplicate_substrings(read_table(spark, data_dir), window=20)
    kept_sha256 = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", kept_sha256, "longest_repeat"
    )
