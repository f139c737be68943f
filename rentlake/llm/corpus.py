"""Shared helpers for preparing the document table and sizing shuffle partitions."""

import math
import string

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.joins import bloom_filter_join
from rentlake.scratch import materialize


class BroadcastModel:
    """A model of bounded size that is broadcast once to each executor, along with its class definitions."""

    def __init__(self, spark: SparkSession, model: object):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    def load(self):
        """Deserialize the model for use within a single task."""
        return cloudpickle.loads(self._pickled.value)


def deduplicate_by_doc_id(df: DataFrame) -> DataFrame:
    """Keep one row per non-null `doc_id`, choosing the greatest text and breaking ties on the other columns.

    Only ids are shuffled to detect duplicates. If there are none, the result is a plain scan of the input.
    """
    valid_rows = df.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        valid_rows.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_rows
    duplicate_ids = materialize(duplicate_ids)
    row_struct = F.struct("*")
    ranking_key = F.struct(
        *(["text"] if "text" in df.columns else []), F.to_json(row_struct)
    )
    deduplicated = (
        valid_rows.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max_by(row_struct, ranking_key).alias("row"))
    )
    return deduplicated.select("row.*").unionByName(
        valid_rows.join(duplicate_ids, "doc_id", "left_anti")
    )


def select_document_texts(
    documents: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return one row per document with `doc_id`, a non-null, valid UTF-8 `text`, and any `extra_columns`."""
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return deduplicate_by_doc_id(
        documents.select(
            F.col("doc_id").cast("bigint"), text.alias("text"), *extra_columns
        )
    )


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Deduplicate documents by `doc_id` and drop those listed in `exclusions`, preserving all columns."""
    excluded_ids = materialize(exclusions.select("doc_id"))
    return bloom_filter_join(
        deduplicate_by_doc_id(documents), excluded_ids, "doc_id", "left_anti"
    )


def compute_num_partitions(
    spark: SparkSession, total_size: float, max_partition_size: int
) -> int:
    """Return the number of partitions needed to stay within `max_partition_size`, with at least one per core."""
    return max(
        math.ceil(total_size / max_partition_size),
        spark.sparkContext.defaultParallelism,
    )


def hash_partition_id(num_partitions: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a uniformly distributed partition id in `[0, num_partitions)`."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_partitions))
