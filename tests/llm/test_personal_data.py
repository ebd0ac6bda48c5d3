"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import re

from cartlake.llm.personal_data import (
    mask_personal_data,
    personal_data_report,
    personal_data_spans,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_fuzz_documents,
    format_spans,
    sha256,
    read_corpus_rows,
)
from tests.support import assert_rows, get_executed_plan


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_digits = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(match)))
    )
    return 13 <= len(extract_digits(match)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_scan(doc_id, text, *_):
    spans_by_kind = [
        [
            (kind, *match.span())
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    return (
        doc_id,
        *map(len, spans_by_kind),
        sha256(format_spans(span for spans in spans_by_kind for span in spans)),
    )


def collect_spans(table, *texts):
    rows = table(list(enumerate(texts))).select(personal_data_spans("text")).collect()
    return [[tuple(span) for span in spans] for (spans,) in rows]


def test_core_spans_match_reference_scan(spark, corpus, sample_dir):
    fragments = [
        *"aZ_@@..-+ (😀é\n0 7",
        "x@y.z",
        "255",
        "256",
        "1.2",
        "0004",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (202) 555", "-0143", "99999999999", "10.0.0.1"]
    rows = [
        *read_corpus_rows(sample_dir),
        *EDGE_CASE_DOCUMENTS,
        *generate_fuzz_documents(1, fragments, 1_500),
    ]
    report = personal_data_report(spark, corpus(documents=rows))
    assert_rows(report.drop("spans"), [reference_pii_scan(*row) for row in rows])
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(report))


def test_card_and_iban_checksums_are_validated(table):
    assert collect_spans(
        table,
        "😀 4111-1111-1111-1111",
        "4111-1111-1111-1112",
        "GB82 WEST 1234 5698 7654 32 EUR",
        "GB83WEST12345698765432",
    ) == [[("card", 2, 21, 0.8)], [], [("iban", 0, 27, 0.8)], []]


def test_context_adjusts_score_and_is_required_only_for_low_confidence_kinds(table):
    assert collect_spans(
        table,
        "Server 10.0.0.1",
        "version 10.0.0.1",
        "SSN: 219-09-9999",
        "part 219-09-9999",
        "(202) 555-0143 is my phone",
        f"phone {'x' * 40} (202) 555-0143",
    ) == [
        [("ip", 7, 15, 1.0)],
        [("ip", 8, 16, 0.55)],
        [("ssn", 5, 16, 0.6)],
        [],
        [("local_phone", 0, 14, 0.6)],
        [],
    ]


def test_context_keyword_applies_to_all_matches_within_40_characters(table):
    cases = {
        "SSN: 219-09-9999, 219-09-9998": "SSN: [SSN], [SSN]",
        "SSN: 000-09-9999, 219-09-9998": "SSN: 000-09-9999, [SSN]",
        "202-555-0143, 202-555-0144 (fax)": "[LOCAL_PHONE], [LOCAL_PHONE] (fax)",
        f"é SSN 219-09-9999{'😀' * 25}219-09-9998": f"é SSN [SSN]{'😀' * 25}[SSN]",
        f"é SSN 219-09-9999{'😀' * 26}219-09-9998": f"é SSN [SSN]{'😀' * 26}219-09-9998",
    }
    masked_df = table(list(enumerate(cases))).select(
        "doc_id", mask_personal_data("text")
    )
    assert_rows(masked_df, enumerate(cases.values()))


def test_additional_kinds_are_listed_after_core_kinds(spark, corpus):
    folder = corpus(documents=[(1, "DE89370400440532013000 a@b.example")])
    expected = (1, 1, 0, 0, 0, sha256("email:23:34"), "email:23:34,iban:0:22")
    assert_rows(personal_data_report(spark, folder), [expected])


def test_scan_scales_to_long_inputs_and_many_matches(spark, corpus):
    texts = [
        "a" * 1_000_000 + " @",
        "7" * 1_000_000,
        "a@b" + ".c" * 300_000,
        "é a@b.c " * 50_000,
    ]
    report = personal_data_report(spark, corpus(documents=list(enumerate(texts))))
    email_spans = format_spans(("email", 8 * i + 2, 8 * i + 7) for i in range(50_000))
    expected = [(0, ""), (1, ""), (2, "email:0:600003"), (3, email_spans)]
    assert_rows(report.select("doc_id", "spans"), expected)


def test_masking_replaces_only_detected_spans(table):
    cases = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        "\ufeff😀 10.0.0.1\ufeff é a@b.example!": "\ufeff😀 [IP]\ufeff é [EMAIL]!",
        "10.0.0.1x10.0.0.2x@b.example.": "[EMAIL].",
        "+1 202 555 0143@b.example end": "[PHONE] end",
        "10.0.0.1+1 202 555 0143": "[IP][PHONE]",
        "é a@b.c " * 50_000: "é [EMAIL] " * 50_000,
    }
    masked_df = table(list(enumerate(cases))).select(
        "doc_id", mask_personal_data("text")
    )
    assert_rows(masked_df, enumerate(cases.values()))
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(masked_df))


def test_empty_table(spark, corpus):
    assert_rows(personal_data_report(spark, corpus()), [])
