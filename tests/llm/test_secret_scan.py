"""Tests for secret scanning. All credentials are synthetic."""

import re
from pathlib import Path

import pytest

from cartlake.llm.secret_scan import (
    CORE_KINDS,
    BlobLedger,
    Rule,
    scan_versions,
    secret_report,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_fuzz_documents,
    format_spans,
    sha256,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import CLUSTER_LIKE_SETTINGS, assert_rows, settings

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    (ASSIGNMENT_PATTERN, 2, 6),
    ("AKIA[A-Z0-9]+", 0, 20),
    ("[0-9a-f]+", 0, 24),
]
PIN = Rule("pin", "[0-9]{4}")
WORD = Rule("word", "sesame")


def reference_secret_scan(doc_id, text, *_):
    spans_by_kind = [
        [
            (kind, *m.span())
            for m in re.finditer(pattern, text or "")
            if len(m[group]) >= min_length
        ]
        for kind, (pattern, group, min_length) in zip(
            CORE_KINDS, REFERENCE_RULES, strict=True
        )
    ]
    sorted_spans = sorted(
        (span for spans in spans_by_kind for span in spans), key=lambda span: span[1]
    )
    return doc_id, *map(len, spans_by_kind), sha256(format_spans(sorted_spans))


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobLedger(spark, str(tmp_path / "ledger"))


def count_scanned_pairs(ledger):
    return sum(len(entry.rule_versions) for entry in ledger.entries().collect())


def test_core_spans_match_reference_scan(spark, corpus, sample_dir):
    fragments = [*"\"' =:😀\n", "token", "API_key", "PassWD", "ſecret"]
    fragments += ["AKIA", "ABCD1234", "0123abcdef01"]
    long_doc = (
        990,
        "x " * 500_000 + "f" * 500_000 + " token=" + " " * 100_000 + "abcdef",
    )
    rows = [
        *read_corpus_rows(sample_dir),
        *EDGE_CASE_DOCUMENTS,
        *generate_fuzz_documents(2, fragments, 1_500),
        long_doc,
    ]
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        report = secret_report(spark, corpus(documents=rows))
        assert_rows(report.drop("spans"), [reference_secret_scan(*row) for row in rows])


def test_detects_additional_credential_formats(spark, corpus):
    texts = [
        "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----",
        "db://nobody:not-a-password@host",
        f"ghp_{'X' * 36}",
        f"eyJ{'X' * 8}.eyJ{'X' * 8}.{'X' * 16}",
        f"xoxb-{'X' * 10}",
    ]
    report = secret_report(spark, corpus(documents=list(enumerate(texts))))
    spans = [
        "private_key:0:74",
        "url_password:5:26",
        "github_token:0:40",
        "web_token:0:40",
    ]
    expected = [(sha256(""), span) for span in (*spans, "slack_token:0:15")]
    assert_rows(report.select("base_sha256", "spans"), expected)


def test_scans_only_new_blob_rule_pairs_and_reports_all_occurrences(table, ledger):
    def scan(rows, *rules):
        versions = with_conflicting_columns(table(rows))
        findings = scan_versions(
            versions, ledger, ["doc_id", "source", "blob"], rules
        ).collect()
        return {
            (row.source, row.doc_id): list(map(tuple, row.secrets)) for row in findings
        }

    history = [
        (1, "1234 sesame", "a.txt"),
        (2, "cleaned", "a.txt"),
        (2, "1234 sesame", "b.txt"),
    ]
    pin_span = ("pin", 0, 4)
    word_span = ("word", 5, 11)
    assert scan(history, PIN) == {
        ("a.txt", 1): [pin_span],
        ("a.txt", 2): [],
        ("b.txt", 2): [pin_span],
    }
    assert count_scanned_pairs(ledger) == 2

    history.append((3, "new", "b.txt"))
    assert scan(history, WORD, PIN)["b.txt", 2] == [pin_span, word_span]
    assert count_scanned_pairs(ledger) == 6
    assert scan(history, WORD)["a.txt", 1] == [word_span]
    assert count_scanned_pairs(ledger) == 6
    assert scan(history, Rule("pin", "[0-9]{3}"))["a.txt", 1] == [("pin", 0, 3)]
    assert count_scanned_pairs(ledger) == 9


def test_rules_support_regex_lookarounds(table, ledger):
    rule = Rule("header", r"(?<=X-Key: )v[0-9]\.([a-z]+)(?=;)", group=1, min_length=4)
    findings = scan_versions(
        table([(1, "X-Key: v1.abc; X-Key: v2.abcd;")]), ledger, rules=[rule]
    )
    assert_rows(findings, [(1, [("header", 22, 29)])])


def test_detects_private_keys_with_headers_and_inside_json(table, ledger):
    bodies = ["\nProc-Type: 4,ENCRYPTED\n\nbm90IGEga2V5\n", r"\nbm90IGEga2V5\n"]
    texts = [
        f"-----BEGIN PRIVATE KEY-----{body}-----END PRIVATE KEY-----" for body in bodies
    ]
    expected = [(i, [("private_key", 0, len(text))]) for i, text in enumerate(texts)]
    assert_rows(scan_versions(table(list(enumerate(texts))), ledger), expected)


def test_deduplicates_large_set_of_findings_recorded_by_two_scans(table, ledger):
    versions = table([(1, "é 1234 " * 100_000)])
    scan_versions(versions, ledger, rules=[PIN])
    ledger.add(ledger.entries())
    findings = scan_versions(versions, ledger, rules=[PIN])
    assert findings.select("secrets.start").first()[0] == list(range(2, 700_000, 7))


def test_incomplete_scan_is_ignored(table, ledger):
    (incomplete_dir := Path(ledger.path, "scan-0")).mkdir(parents=True)
    (incomplete_dir / "part-0.parquet").write_text("cut short on purpose")
    findings = scan_versions(table([(1, "1234")]), ledger, rules=[PIN])
    assert_rows(findings, [(1, [("pin", 0, 4)])])


def test_empty_table(spark, corpus):
    assert_rows(secret_report(spark, corpus()), [])
