"""Incremental secret scanning of all file versions, once per content hash and rule version."""

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from cartlake.llm.corpus import empty_if_null, read_corpus
from cartlake.llm.spans import bind, find_match_spans, spans_when, span_summary
from cartlake.operators.joins import join_lookup
from cartlake.sources import files
from cartlake.sources.scratch import create_scratch_folder, scratch_table

CORE_KINDS = ("assign", "access", "hex")


@dataclass(frozen=True)
class Rule:
    """A detection rule: a Java regex `pattern` whose `group` needs at least `min_length` characters.

    The span covers the whole match. As a prefilter, the pattern only runs on texts containing `clue`.
    """

    kind: str
    pattern: str
    clue: str = ""
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """A hash of the rule's fields, so that any edit triggers a rescan of every blob."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]

    def findings(self, text: Column) -> Column:
        """Return the spans that match this rule, each tagged with its `rule_version`."""

        def filter_by_length(spans: Column) -> Column:
            values = regexp_extract_all(text, lit(self.pattern), self.group)
            valid_or_null = zip_with(
                spans,
                values,
                lambda span, value: when(length(value) >= self.min_length, span),
            )
            return spans_when(
                size(spans) > 0, F.filter(valid_or_null, lambda span: span.isNotNull())
            )

        def to_finding(span: Column) -> Column:
            version = lit(self.version).alias("rule_version")
            return struct(
                version, span["start"].alias("start"), span["end"].alias("end")
            )

        spans = bind(find_match_spans(text, self.pattern), filter_by_length)
        return spans_when(text.contains(self.clue), transform(spans, to_finding))


# Three generic patterns, followed by the published formats of common credentials.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}+", clue="AKIA"),
    Rule("hex", "[0-9a-f]{24,}+"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]++|-(?!----))++-----END [A-Z ]{11,31}-----",
        clue="-----BEGIN ",
    ),
    Rule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+", clue=".eyJ"
    ),
    Rule("url_password", r"(?<=://)[^\s/:@]++:[^\s/:@]{3,}+(?=@)", clue="://"),
    Rule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}+", clue="_"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}+", clue="xox"),
)

_LEDGER_SCHEMA = """
    blob binary,
    rule_versions array<string>,
    findings array<struct<rule_version: string, start: int, end: int>>
"""


@dataclass(frozen=True)
class BlobLedger:
    """An append-only log of the rule versions applied to each blob, and their findings.

    Content is identified only by its SHA-256 (`blob`), so the ledger stores no secrets. Each scan
    adds a Parquet directory under `path`, which is only read once marked complete. An interrupted
    scan is redone, and concurrent scans at worst record duplicate findings.
    """

    spark: SparkSession
    path: str

    def entries(self) -> DataFrame:
        """Return one row per blob and scan, with the applied `rule_versions` and their `findings`."""
        scan_paths = [
            f"{self.path}/{name}" for name in files.children(self.spark, self.path)
        ]
        completed_paths = [
            path for path in scan_paths if files.exists(self.spark, f"{path}/_COMPLETE")
        ]
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*completed_paths)

    def add(self, entries: DataFrame) -> None:
        scan_path = f"{self.path}/scan-{uuid.uuid4().hex}"
        entries.write.parquet(scan_path)
        files.touch(self.spark, f"{scan_path}/_COMPLETE")

    def gathered(self, column: str) -> DataFrame:
        """Concatenate each blob's `rule_versions` or `findings` across scans, keeping duplicates."""
        elements = flatten(collect_list(column)).alias(column)
        return self.entries().filter(size(column) > 0).groupBy("blob").agg(elements)


def scan_versions(
    versions_df: DataFrame,
    ledger: BlobLedger,
    location_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return each row's `location_cols` (such as path and commit) and the `secrets` in its `text`.

    Secrets are spans (`kind`, `start`, `end`) in code points, ordered by start and then by rule.
    Only (content, rule version) pairs missing from the ledger are scanned, once each however many
    rows share the content, and then appended to the ledger. Findings from rules no longer in
    `rules` are excluded. Null texts have no secrets; locations may be null or duplicated.
    """
    text = empty_if_null("text")
    content_hash = unhex(sha2(text, 256)).alias("blob")
    hashed_df = scratch_table(
        versions_df.select(struct(*location_cols).alias("place"), content_hash)
    )
    current_versions = lit([rule.version for rule in rules])

    blobs_df = hashed_df.select("blob").distinct()
    missing_versions = array_except(
        current_versions, coalesce("rule_versions", array())
    )
    pending_df = scratch_table(
        blobs_df.join(ledger.gathered("rule_versions"), "blob", "left")
        .withColumn("rule_versions", missing_versions)
        .filter(size("rule_versions") > 0)
    )
    if not pending_df.isEmpty():
        ledger.add(
            _scan_blobs(
                versions_df.select(content_hash, text.alias("text")), pending_df, rules
            )
        )

    secrets = _current_spans(coalesce("findings", array()), rules).alias("secrets")
    return join_lookup(hashed_df, ledger.gathered("findings"), "blob").select(
        "place.*", secrets
    )


def _scan_blobs(
    contents_df: DataFrame, pending_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    # Each task deduplicates its partition before the shuffle. When few blobs are pending, Spark also
    # pushes the semi join below the shuffle, so already scanned texts are not shuffled.
    deduplicated_df = contents_df.dropDuplicates(["blob"]).join(
        pending_df, "blob", "left_semi"
    )
    rule_findings = [
        spans_when(
            array_contains("rule_versions", rule.version), rule.findings(col("text"))
        )
        for rule in rules
    ]
    findings = concat(*rule_findings).alias("findings")
    return deduplicated_df.join(pending_df, "blob").select(
        "blob", "rule_versions", findings
    )


def _current_spans(findings: Column, rules: Sequence[Rule]) -> Column:
    current_versions = lit([rule.version for rule in rules])
    kinds = lit([rule.kind for rule in rules])

    def to_sort_key(finding: Column) -> Column:
        rule_no = (
            array_position(current_versions, finding["rule_version"])
            .cast("int")
            .alias("rule_no")
        )
        return struct(
            finding["start"].alias("start"), rule_no, finding["end"].alias("end")
        )

    def resolve_kind(span: Column) -> Column:
        kind = element_at(kinds, span["rule_no"]).alias("kind")
        return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    # On structs, `array_distinct` would be quadratic in the number of findings per text.
    def deduplicate_sorted(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans, lambda span, i: ~span.eqNullSafe(get(sorted_spans, i - 1))
        )

    spans = F.filter(transform(findings, to_sort_key), lambda span: span["rule_no"] > 0)
    return transform(bind(sort_array(spans), deduplicate_sorted), resolve_kind)


def secret_report(
    spark: SparkSession, corpus_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report counts and a digest of each document's secret assignments, access keys and hex strings.

    `spans` also lists the other kinds. Without a `ledger` directory, this runs a full scan.
    """
    blob_ledger = BlobLedger(spark, ledger or create_scratch_folder(spark))
    secrets_df = scan_versions(read_corpus(spark, corpus_dir), blob_ledger)
    return secrets_df.select("doc_id", *span_summary("secrets", CORE_KINDS))
