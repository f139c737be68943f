from dataclasses import replace

from pyspark.sql import functions as F

from rentlake.llm import queries
from rentlake.llm.secret_rules import BASE_RULES, DEFAULT_RULES
from rentlake.llm.secret_scan import BlobScanLog
from tests.llm.brute_force import find_secret_spans, sha256
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    read_texts,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows, collect_tuples

# All credentials in this file are fake test values.
HEX = "0123456789abcdef"
ACCESS = "AKIA" + "TEST" * 3 + "00"
SECRET_SAMPLES = [
    f"😀 é Token = '{HEX}' and {ACCESS}, twice: {ACCESS}{ACCESS}",
    f"too short: {HEX[1:]} {ACCESS[:-1]} secret=elevenchars",
    'a short value hides the next name: token=secret: abcdefghijklmnop, "API_KEY": "abcdefghijkl"',
    "only ASCII letters fold: ſecret=abcdefghijklmn to\u212aen=abcdefghijklmn",
    f"AKIA{'1' * 16} {HEX.upper()}",
    "filler " * 100_000 + f"passwd:{HEX}",
    "a" * 300_000,
]


def expected_report(data_dir: str):
    for doc_id, text in read_texts(data_dir).items():
        spans = find_secret_spans(text)
        counts = {
            f"n_{rule.kind}": sum(span.startswith(rule.kind) for span in spans)
            for rule in BASE_RULES
        }
        yield {
            "doc_id": doc_id,
            **counts,
            "base_sha256": sha256(",".join(spans)),
            "spans": ",".join(spans),
        }


def collect_secret_kinds(scanned_df) -> dict[int, list[str]]:
    return {
        row["doc_id"]: [span["kind"] for span in row["spans"]]
        for row in collect_rows(scanned_df)
    }


def test_query_matches_brute_force(spark, medium_dir, tmp_path):
    texts = {**EDGE_CASE_TEXTS, **dict(enumerate(SECRET_SAMPLES * 2, start=100))}
    for data_dir in (
        medium_dir,
        write_corpus(tmp_path, documents=make_document_rows(texts)),
    ):
        assert_same_rows(
            queries.secret_scan(spark, data_dir), expected_report(data_dir)
        )


def test_detects_known_secret_formats(spark, tmp_path):
    texts = {
        1: "-----BEGIN TEST " + "PRIVATE KEY-----\nQUJD\n",
        2: "ghp" + "_" + "Z" * 36,
        3: "eyJ" + "X" * 12 + ".eyJ" + "Y" * 12 + "." + "Z" * 12,
        4: "see https://user:madeup@host.example/ and https://host.example:8080/a@b",
    }
    scanned_df = BlobScanLog(spark, f"{tmp_path}/ledger").scan(
        make_documents_df(spark, texts)
    )
    assert collect_secret_kinds(scanned_df) == {
        1: ["private_key"],
        2: ["service_token"],
        3: ["web_token"],
        4: ["url_password"],
    }


def test_scans_only_new_blob_and_rule_version_pairs(spark, tight_limits, tmp_path):
    scan_log = BlobScanLog(spark, f"{tmp_path}/ledger")

    def count_rules_per_entry() -> list[int]:
        return [
            size
            for (size,) in collect_tuples(
                scan_log.entries().select(F.size("rule_versions"))
            )
        ]

    texts = {1: f"x {HEX}", 2: "clean", 3: f"x {HEX}"}
    assert collect_secret_kinds(scan_log.scan(make_documents_df(spark, texts))) == {
        1: ["hex"],
        2: [],
        3: ["hex"],
    }
    assert count_rules_per_entry() == [len(DEFAULT_RULES)] * 2

    texts |= {4: f"x {HEX}", 5: ACCESS}
    docs = make_documents_df(spark, texts).withColumn(
        "file", F.concat(F.lit("file-"), "doc_id")
    )
    findings_df = scan_log.scan(docs, path="file").filter(F.size("spans") > 0)
    assert collect_tuples(findings_df, "path") == [
        ("file-1",),
        ("file-3",),
        ("file-4",),
        ("file-5",),
    ]
    assert count_rules_per_entry() == [len(DEFAULT_RULES)] * 3

    stricter_rules = [
        replace(rule, min_length=20) if rule.kind == "hex" else rule
        for rule in DEFAULT_RULES
    ]
    assert collect_secret_kinds(scan_log.scan(docs, stricter_rules)) == {
        1: [],
        2: [],
        3: [],
        4: [],
        5: ["access"],
    }
    assert count_rules_per_entry() == [1] * 3 + [len(DEFAULT_RULES)] * 3


def test_duplicate_log_entries_do_not_duplicate_findings(spark, tmp_path):
    scan_log = BlobScanLog(spark, f"{tmp_path}/ledger")
    docs = make_documents_df(spark, {1: HEX})
    scan_log.scan(docs)
    scan_log.entries().write.mode("append").parquet(scan_log.root)
    assert collect_secret_kinds(scan_log.scan(docs)) == {1: ["hex"]}
