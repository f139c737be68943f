"""Incrementally scan every file version for secrets, running each rule only once per distinct text.

Each distinct text is a blob, content-addressed by its SHA-256. A scan log records which rule versions have run on each
blob and their findings. Later scans read only the texts with pending rules, and run only those rules on them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.arrays import to_list_array, sizes_to_offsets, iter_text_blocks
from rentlake.llm.corpus import select_document_texts
from rentlake.llm.joins import bloom_filter_join
from rentlake.llm.secret_rules import DEFAULT_RULES, Rule
from rentlake.operators.relational import make_struct
from rentlake.operators.sizing import repartition_small_scan
from rentlake.scratch import materialize
from rentlake.sources.folders import exists
from rentlake.sources.parquet import empty_dataframe, parquet_writer

_FINDINGS = "findings array<struct<rule_version: string, start: bigint, end: bigint>>"
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct({"rule_version": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_ENTRY_SCHEMA = f"blob binary, rule_versions array<string>, {_FINDINGS}"
# A blob's pending rules are encoded as a bitmask in one signed 64-bit integer.
MAX_RULES = 63


@dataclass(frozen=True)
class BlobScanLog:
    """An append-only Parquet table with one entry per blob and scan. Stores secret locations, never secret values.

    Entries are self-contained and duplicates have no effect, so an interrupted scan can safely be rerun.
    """

    spark: SparkSession
    root: str

    def entries(self) -> DataFrame:
        """Read all entries: `blob`, the `rule_versions` that were run on it, and their `findings`."""
        if not exists(self.spark, self.root):
            return empty_dataframe(self.spark, _ENTRY_SCHEMA)
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(self.root)

    def scan(
        self,
        versions_df: DataFrame,
        rules: Sequence[Rule] = DEFAULT_RULES,
        path: str | None = None,
    ) -> DataFrame:
        """Update the scan log and return the findings for each file version, wherever its blob was first seen.

        `versions_df` has a `doc_id` and `text` for every historical version of every file, and `path` optionally names
        its file path column. The result has `doc_id`, `path` if given, `blob`, and `spans`: the `kind`, `start` and
        exclusive `end` in code points of each finding, sorted by start and then by rule order.

        Null and empty texts share one blob with no findings, and long texts are scanned in full. Duplicate texts are
        scanned once. Rows with a null id are dropped, rows are deduplicated by id, and other columns are not read.
        Empty input returns no rows and writes no entries.
        """
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(
                f"Expected 1 to {MAX_RULES} rules. Further ones can follow in another scan."
            )
        texts_df = select_document_texts(
            versions_df, *([F.col(path).alias("path")] if path else [])
        )
        hashed_df = materialize(
            texts_df.withColumn("blob", _content_hash("text")).drop("text")
        )
        self._record(texts_df, self._unseen(hashed_df, rules), rules)
        findings_df = hashed_df.join(materialize(self._spans(rules)), "blob", "left")
        return findings_df.select(
            *hashed_df.columns, F.coalesce("spans", F.array()).alias("spans")
        )

    def _unseen(self, hashed_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return one `doc_id` per blob that still needs scanning, with a `pending` bitmask of the rules to run."""
        was_run = (
            F.array_contains("rule_versions", rule.version).cast("bigint")
            for rule in rules
        )
        scanned_mask = sum(
            F.shiftleft(flag, rule_idx) for rule_idx, flag in enumerate(was_run)
        )
        scanned_df = (
            self.entries().groupBy("blob").agg(F.bit_or(scanned_mask).alias("seen"))
        )
        blobs_df = (
            hashed_df.groupBy("blob")
            .agg(F.min("doc_id").alias("doc_id"))
            .join(scanned_df, "blob", "left")
        )
        pending_mask = F.lit(2 ** len(rules) - 1).cast("bigint") - F.coalesce(
            "seen", F.lit(0)
        )
        return materialize(
            blobs_df.filter(pending_mask != 0).select(
                "doc_id", pending_mask.alias("pending")
            )
        )

    def _record(
        self, texts_df: DataFrame, pending_df: DataFrame, rules: Sequence[Rule]
    ) -> None:
        if pending_df.isEmpty():
            return
        pending_texts_df = bloom_filter_join(
            repartition_small_scan(texts_df), pending_df, "doc_id"
        )
        blobs_df = pending_texts_df.select(
            _content_hash("text").alias("blob"), "pending", "text"
        )
        parquet_writer(
            blobs_df.mapInArrow(partial(_run_rules, rules), _ENTRY_SCHEMA), "append"
        ).save(self.root)

    def _spans(self, rules: Sequence[Rule]) -> DataFrame:
        """Return the sorted `spans` of each blob that has findings from the current rule versions."""
        rank = F.array_position(
            F.lit([rule.version for rule in rules]), F.col("rule_version")
        ).cast("int")
        findings_df = (
            self.entries().select("blob", F.inline("findings")).filter(rank > 0)
        )
        sorted_spans = F.sort_array(
            F.collect_set(F.struct("start", rank.alias("rank"), "end"))
        )
        kinds = F.lit([rule.kind for rule in rules])
        spans = F.transform(
            sorted_spans,
            lambda span: make_struct(
                kind=kinds[span.rank - 1], start=span.start, end=span.end
            ),
        )
        return findings_df.groupBy("blob").agg(spans.alias("spans"))


def _content_hash(text_col: str) -> Column:
    return F.unhex(F.sha2(text_col, 256))


def _run_rules(
    rules: Sequence[Rule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    versions = [rule.version for rule in rules]
    for block in iter_text_blocks(batches):
        is_pending = (
            block["pending"].to_numpy()[:, None] >> np.arange(len(rules)) & 1
        ).astype(bool)
        findings = [[] for _ in range(len(block))]
        for rule, version, row_indices in zip(
            rules, versions, map(np.flatnonzero, is_pending.T)
        ):
            texts = block["text"].take(row_indices)
            may_match = pc.match_substring_regex(texts, rule.pattern)
            for row_idx, text in zip(
                row_indices[may_match.to_numpy(zero_copy_only=False)],
                texts.filter(may_match).to_pylist(),
            ):
                findings[row_idx] += [(version, *span) for span in rule.spans(text)]
        applied_versions = to_list_array(
            pa.array(versions).take(is_pending.nonzero()[1]),
            sizes_to_offsets(is_pending.sum(axis=1)),
        )
        yield pa.record_batch(
            {
                "blob": block["blob"],
                "rule_versions": applied_versions,
                "findings": pa.array(findings, _FINDINGS_ARROW_TYPE),
            }
        )
