"""PII detection: regexes find candidate spans, checksums validate them, and context scores them.

Detection is a single SQL expression per row, so it needs no Python on the executors and no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    forall,
    least,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from cartlake.llm.corpus import empty_if_null, read_corpus
from cartlake.llm.spans import (
    bind,
    find_match_spans,
    mask_spans,
    spans_when,
    span_summary,
    with_context,
)

CORE_KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 40
_CUE_BONUS = 0.3
_NEGATIVE_CUE_PENALTY = 0.2
_NEGATIVE_CUES = "build|example|invoice|isbn|order|serial|sku|tracking|version"

# Country codes by IBAN length. IBANs from other countries only match when written without spaces.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "BR|UA",
}


@dataclass(frozen=True)
class Detector:
    """A detector for one kind of personal data.

    A match of the Java regex `pattern` that passes the `confirms` validator gets the base `score`.
    Any of the `cues` (lowercase keywords joined by `|`) nearby raises it. The pattern only runs on
    texts that match `clue`, a cheaper prefilter regex for something that every match contains.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    cues: str
    clue: str = "[0-9]"


def _digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    def luhn_value(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    def passes_luhn(digits: Column) -> Column:
        values = transform(split(reverse(digits), ""), luhn_value)
        total = aggregate(values, lit(0), lambda acc, value: acc + value)
        return when(F.length(digits).between(13, 19), total % 10 == 0)

    return bind(_digits(match), passes_luhn)


def _passes_mod_97(match: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _iban_pattern() -> str:
    country_patterns = (
        f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})\b(?:{'|'.join(country_patterns)}|[A-Z0-9]{{15,34}})\b"


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# in time and constant in stack depth on very long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirms=lambda match: lit(True),
        score=0.85,
        cues="contact|email|mail|mailto|write",
        clue="@",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirms=_is_ipv4_address,
        score=0.75,
        cues="address|client|host|ip|login|server",
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        confirms=_is_card,
        score=0.8,
        cues="amex|card|credit|cvv|debit|mastercard|visa",
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        confirms=lambda match: F.length(_digits(match)).between(9, 15),
        score=0.75,
        cues="call|fax|mobile|phone|tel|telephone",
    ),
    Detector(
        "iban",
        _iban_pattern(),
        confirms=_passes_mod_97,
        score=0.8,
        cues="account|bank|bic|iban|transfer",
    ),
    Detector(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        confirms=lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
        score=0.3,
        cues="social security|ssn|taxpayer",
    ),
    Detector(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+(][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        confirms=lambda match: _digits(match).rlike("^[2-9]..[2-9]"),
        score=0.3,
        cues="call|fax|mobile|phone|tel|telephone",
    ),
)


def personal_data_spans(
    text: Column | str,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = 0.5,
) -> Column:
    """Return the validated spans (`kind`, `start`, `end`, `score`), ordered by detector and start.

    Offsets are in code points and ends are exclusive. A match that fails validation is dropped
    without trying a shorter one. Spans of different kinds may overlap. With the default
    `min_score`, context never removes a core-kind or IBAN span, whereas social security and local
    phone numbers need a context keyword. A null or empty text has no spans.
    """

    def scan(bound_text: Column) -> Column:
        span_arrays = [
            spans_when(bound_text.rlike(d.clue), _scored_spans(bound_text, d))
            for d in detectors
        ]
        return F.filter(concat(*span_arrays), lambda span: span["score"] >= min_score)

    return bind(empty_if_null(text), scan)


def _scored_spans(text: Column, detector: Detector) -> Column:
    def score_span(span: Column) -> Column:
        def has_cue(cues: str) -> Column:
            return span["context"].rlike(rf"(?i)\b(?:{cues})\b").cast("int")

        score = (
            detector.score
            + _CUE_BONUS * has_cue(detector.cues)
            - _NEGATIVE_CUE_PENALTY * has_cue(_NEGATIVE_CUES)
        )
        return struct(
            lit(detector.kind).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            F.round(least(score, lit(1.0)), 2).alias("score"),
        )

    candidate_spans = find_match_spans(text, detector.pattern)
    valid_spans = F.filter(
        candidate_spans, lambda span: detector.confirms(span["match"])
    )
    return transform(with_context(text, valid_spans, _CONTEXT_CHARS), score_span)


def mask_personal_data(
    text: Column | str,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = 0.5,
) -> Column:
    """Replace each PII span with a placeholder such as `[EMAIL]`. Null stays null."""
    return mask_spans(text, personal_data_spans(text, detectors, min_score))


def personal_data_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report counts and a digest of email, IP, card and phone spans, plus all spans, per document.

    Rows are processed independently, so duplicate rows and null ids are preserved.
    """
    spans_df = read_corpus(spark, corpus_dir).select(
        "doc_id", personal_data_spans("text").alias("found")
    )
    return spans_df.select("doc_id", *span_summary("found", CORE_KINDS))
