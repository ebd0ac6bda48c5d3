"""Exact deduplication that handles heavy hitters map-side and shuffles the remaining rows.

Texts are duplicates if they are identical after lowercasing A-Z; null equals the empty string. The
row with the largest `doc_id` in each group is kept, with null IDs ranked last.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    translate,
    when,
)

from cartlake.llm.corpus import (
    deduplicate_by_key,
    empty_if_null,
    pack_rows,
    read_corpus,
)
from cartlake.operators.joins import join_lookup
from cartlake.sources.scratch import scratch_table

HEAVY_HITTER_COUNTERS = 1_000


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of the text after lowercasing A-Z."""
    text = empty_if_null(text)
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return sha2(when(is_ascii, lower(text)).otherwise(translated), 256)


def find_heavy_hitters(
    digests: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return `keep_id` and `group_size` per duplicate `digest` in over 1 / `counters` of all rows.

    `freqItems` is Spark's Misra-Gries summary: each task keeps `counters` counters (10,000 at
    most), and merging them never loses a heavy hitter. It can return false positives, so a
    second pass counts the candidates exactly. The result has at most `counters` rows.
    """
    num_partitions = digests.sparkSession.sparkContext.defaultParallelism
    summary = digests.coalesce(num_partitions).freqItems(["digest"], 1 / counters)
    candidates = summary.select(explode("digest_freqItems").alias("digest"))
    verified = _duplicate_groups(
        digests.join(broadcast(candidates), "digest", "left_semi")
    )
    return scratch_table(
        verified.filter(col("group_size") > digests.count() / counters)
    )


def _duplicate_groups(digests: DataFrame) -> DataFrame:
    aggregates = F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    return digests.groupBy("digest").agg(*aggregates).filter(col("group_size") > 1)


def _materialize_digests(docs: DataFrame) -> DataFrame:
    return scratch_table(docs.select("doc_id", text_digest("text").alias("digest")))


def mark_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return each row's `digest`, `group_size` and the ID of the retained document (`keep_id`).

    Texts are read once and never shuffled. Duplicate rows are all counted and returned.
    """
    digests = _materialize_digests(docs)
    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    infrequent = digests.join(heavy_hitters, "digest", "left_anti")
    marked_infrequent = join_lookup(infrequent, _duplicate_groups(infrequent), "digest")
    return marked_infrequent.unionByName(digests.join(heavy_hitters, "digest")).select(
        "doc_id",
        coalesce("keep_id", "doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Keep exactly one row per distinct text, with all columns, even if rows are fully identical.

    Duplicates of heavy hitters are filtered out map-side, before the shuffle.
    """
    heavy_hitters = broadcast(find_heavy_hitters(_materialize_digests(docs), counters))
    packed = pack_rows(docs, text_digest("text").alias("digest")).join(
        heavy_hitters, "digest", "left"
    )
    candidates = packed.filter("keep_id IS NULL OR keep_id = row.doc_id")
    return deduplicate_by_key(
        candidates, "digest", desc_nulls_last("row.doc_id")
    ).select("row.*")


def exact_copy_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the retained document ID, duplicate group size and text digest for each document."""
    return mark_exact_duplicates(read_corpus(spark, input_dir)).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "digest AS text_sha256",
    )
