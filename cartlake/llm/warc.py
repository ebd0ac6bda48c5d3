"""Write WARC archives with revisit records for duplicate payloads, and read them in parallel splits.

A task that starts mid-file cannot distinguish a real record from an archive embedded in a payload.
Tasks therefore emit only candidate boundaries, each with the offset of its successor. The valid
records are those reachable from the start of the file, and are found by pointer jumping.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import closing, nullcontext, suppress
from datetime import UTC, datetime
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    length,
    lit,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha1,
    sha2,
    struct,
    when,
)

from cartlake.errors import CartlakeError
from cartlake.llm.corpus import read_corpus
from cartlake.llm.warc_records import Archive, DamagedArchiveError, write_archive
from cartlake.operators.joins import join_lookup
from cartlake.sources import files
from cartlake.sources.scratch import create_scratch_folder, scratch_table

MIN_REVISIT_BYTES = 1_000
SPLIT_BYTES = 8 << 20

_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per row (`page_id`, `url`, binary `payload`) to an empty folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    ID is written as a response and the others as revisits of it. A null payload is treated as
    empty, a null ID sorts lowest, and a null ID or URL is omitted from the header. Line breaks in
    a URL are percent-encoded. Duplicate rows produce duplicate records. The folder may be on any
    filesystem that Arrow supports.
    """
    spark = pages.sparkSession
    if files.children(spark, folder):
        raise CartlakeError(f"{folder} is not empty")
    output_uri = files.uri(spark, folder)
    suffix = ".warc.gz" if compress else ".warc"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        records = (record.as_py() for batch in batches for record in batch["record"])
        if first := next(records, None):
            uri = f"{output_uri}/part-{task.partitionId():05d}{suffix}"
            write_archive(uri, task.taskAttemptId(), chain([first], records))
            yield pa.record_batch({"path": [uri]})

    records = _with_originals(pages, min_revisit_bytes).select(
        _serialize_record(captured_at).alias("record")
    )
    records.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original`, the canonical page's ID and URL, to pages that share a large payload."""
    payload = coalesce("payload", lit(b""))
    content_hash = sha2(payload, 256).alias("content")
    hashed = pages.select("page_id", "url", payload.alias("payload"), content_hash)
    large_by_hash = hashed.filter(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    groups = large_by_hash.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("n")
    )
    return join_lookup(
        hashed, scratch_table(groups.filter("n > 1").drop("n")), "content"
    )


def _serialize_record(captured_at: datetime) -> Column:
    def build_record_id(id_col: str) -> Column:
        digest = md5(concat_ws(":", id_col, "content"))
        uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
        return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    def escape_line_breaks(url_col: str) -> Column:
        return replace(replace(url_col, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))

    def format_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
        return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")

    is_revisit = expr("original IS NOT NULL AND NOT original.page_id <=> page_id")
    http_fields = {
        "Content-Type": lit("text/html"),
        "Content-Length": length("payload"),
    }
    http_header = format_header("HTTP/1.1 200 OK", http_fields)
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": escape_line_breaks("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("original.page_id")),
        "WARC-Refers-To-Target-URI": when(
            is_revisit, escape_line_breaks("original.url")
        ),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    return concat(
        format_header("WARC/1.1", warc_fields), http_header, body, lit(b"\r\n\r\n")
    )


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read the archives at `path` as one row per record: `path`, `offset`, `header` and `payload`.

    Files may be uncompressed or gzipped per record. A file gzipped as a whole is not splittable,
    so a single task streams it. The payload of an HTTP message is its dechunked body. If a file's
    record chain is broken, the read fails with the path and offset; with `strict=False`, the
    records before that offset are returned instead. Empty files and folders yield no records.
    """
    nonempty_files = spark.read.format("binaryFile").load(path).filter("length > 0")
    archives = nonempty_files.select(col("_metadata.file_path").alias("path"), "length")
    total_bytes, max_file_bytes = (
        archives.agg(F.sum("length"), F.max("length")).fillna(1).first()
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / _BYTES_PER_TASK)
    )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, start in _open_archives(batches):
            offsets, successors = archive.candidates(start, start + split_bytes)
            paths = pa.repeat(archive.uri, len(offsets))
            columns = [paths, offsets, successors, _chain_ends(offsets, successors)]
            yield pa.record_batch(columns, ["path", "offset", "successor", "target"])

    def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for archive, start in _open_archives(batches):
            with nullcontext() if strict else suppress(DamagedArchiveError):
                for record in archive.records(
                    start, (start // split_bytes + 1) * split_bytes
                ):
                    yield archive.uri, *record

    split_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = archives.select("path", explode(split_offsets).alias("offset"))
    candidates = splits.repartition(n_tasks).mapInArrow(
        find_candidates, "path string, offset long, successor long, target long"
    )
    first_records = _first_record_per_split(
        scratch_table(candidates), math.ceil(max_file_bytes / split_bytes)
    )
    entry_points = splits.filter("offset = 0").union(first_records.filter("offset > 0"))
    return entry_points.repartition(n_tasks).mapInArrow(
        lambda batches: _to_record_batches(parse_records(batches)),
        "path string, offset long, header string, payload binary",
    )


def _open_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Archive, int]]:
    for batch in batches:
        for row in batch.to_pylist():
            with closing(Archive(row["path"])) as archive:
                yield archive, row["offset"]


def _to_record_batches(records: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for path, offset, header, payload in records:
        header_text = header.decode(errors="replace")
        rows.append(
            {"path": path, "offset": offset, "header": header_text, "payload": payload}
        )
        if (n_bytes := n_bytes + len(header) + len(payload)) >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Find each chain's first offset outside this split's candidates, using pointer jumping."""
    has_next = np.isin(successors, offsets)
    tail_indices = np.where(
        has_next, np.searchsorted(offsets, successors), np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        tail_indices = tail_indices[tail_indices]
    return successors[tail_indices]


def _first_record_per_split(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Find the first valid record of each split, if any, by pointer jumping across splits.

    Only candidates where a chain enters a split are considered. Each iteration marks the targets
    of reachable candidates and doubles the jump distance, so the number of iterations is
    logarithmic in the file size.
    """
    join_keys = ["path", "offset"]
    entry_points = candidates.selectExpr(
        "path", "explode(array(0, target)) AS offset"
    ).distinct()
    edges = candidates.join(entry_points, join_keys, "left_semi").withColumn(
        "reached", expr("offset = 0")
    )
    for _ in range((max_splits - 1).bit_length()):
        edges = scratch_table(edges)
        reachable = edges.filter("reached").selectExpr(
            "path", "target AS offset", "true AS marked"
        )
        next_edges = edges.selectExpr("path", "offset AS target", "target AS beyond")
        edges = (
            edges.join(reachable, join_keys, "left")
            .join(next_edges, ["path", "target"], "left")
            .selectExpr(
                *join_keys,
                "beyond AS target",
                "reached OR marked IS NOT NULL AS reached",
            )
        )
    return edges.filter("reached").select(*join_keys)


def header_field(name: str) -> Column:
    """Extract a field's value from a record's `header`, or null if the field is missing."""
    pattern = rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)"
    return get(regexp_extract_all("header", lit(pattern)), 0)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and summarize each page's record.

    Size and SHA-1 are computed from the payload that was read back. For a revisit, they come from
    the response record of the page in `refers_to`.
    """
    pages = read_corpus(spark, folder, "pages")
    archive_dir = create_scratch_folder(spark)
    payloads = pages.select(
        "page_id", "url", col("html").cast("binary").alias("payload")
    )
    write_warc(payloads, archive_dir, datetime.now(UTC))

    records = scratch_table(
        read_warc(spark, archive_dir).select(
            header_field("Page-ID")
            .cast(pages.schema["page_id"].dataType)
            .alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            header_field("WARC-Type").alias("record_type"),
            coalesce(*map(header_field, ["WARC-Refers-To", "WARC-Record-ID"])).alias(
                "holder"
            ),
        )
    )
    responses = records.filter("record_type = 'response'")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "holder"
    )
    resolved = join_lookup(revisits, originals, "holder")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("holder")
