"""Near-duplicate detection by Hamming distance between SimHash fingerprints."""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lower, lpad, struct
from xxhash import xxh64_intdigest

from cartlake.llm.corpus import document_key, deduplicate_by_key, pack_rows, read_corpus
from cartlake.llm.vantage import spanning_edges
from cartlake.llm.words import apply_text_udf
from cartlake.operators.graph import connected_components
from cartlake.operators.joins import join_lookup
from cartlake.sources.scratch import scratch_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Duplicate shingles are counted. Words are split on ASCII whitespace, with A-Z lowercased. A text
    with fewer than `shingle_words` words is one shingle, and one with no words has fingerprint 0.
    """
    return apply_text_udf(
        partial(_fingerprint, shingle_words=shingle_words), "long", text
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `fingerprint` and `component_id`, the smallest `doc_id` in its component.

    Fingerprints are connected if they differ in at most `max_distance` bits. Each distinct one is
    searched once, so exact duplicates add no search cost. Texts without words are grouped like any
    other. Duplicate rows are preserved, and `component_id` is null only if all the group's ids are.
    """
    fingerprints_df = _materialize_fingerprints(docs, shingle_words)
    grouped_df = join_lookup(
        fingerprints_df,
        _group_representatives(fingerprints_df, max_distance),
        "fingerprint",
    )
    return grouped_df.selectExpr(
        "key.doc_id", "fingerprint", "leader.key.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group in `near_duplicate_groups`: the one with the smallest `doc_id`.

    Texts are shuffled at most once. Duplicate rows are removed first, which eliminates hot keys
    and leaves the rows already partitioned for the anti join.
    """
    fingerprints_df = _materialize_fingerprints(docs, shingle_words)
    grouped_df = join_lookup(
        fingerprints_df,
        _group_representatives(fingerprints_df, max_distance),
        "fingerprint",
    )
    duplicates_df = scratch_table(
        grouped_df.filter("key != leader.key").select("key").distinct()
    )
    # Materialized fields are nullable. An implicit cast in the join would cause an extra shuffle.
    keyed_df = pack_rows(
        docs, document_key().cast(duplicates_df.schema["key"].dataType).alias("key")
    )
    if not fingerprints_df.groupBy("key").count().filter("count > 1").isEmpty():
        keyed_df = deduplicate_by_key(keyed_df, "key")
    return keyed_df.join(duplicates_df, "key", "left_anti").select("row.*")


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return scratch_table(docs.select(document_key(), fingerprint))


def _group_representatives(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint to its group's representative (`leader`), chosen by smallest id."""
    sort_key = struct(isnull("key.doc_id").alias("lacks_id"), "key")
    first_docs_df = scratch_table(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components_df = connected_components(spanning_edges(first_docs_df, max_distance))
    members_df = first_docs_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )

    materialized_df = scratch_table(members_df)
    representatives_df = materialized_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    mapping_df = join_lookup(materialized_df, representatives_df, "component").select(
        "fingerprint", "leader"
    )
    representative = coalesce("leader", "first").alias("leader")
    return first_docs_df.join(mapping_df, "fingerprint", "left").select(
        "fingerprint", representative
    )


def near_copy_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's fingerprint as 16 hex digits and the smallest id in its group."""
    groups_df = near_duplicate_groups(read_corpus(spark, corpus_dir))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )
