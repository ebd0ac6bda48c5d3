"""Detect benchmark contamination in documents using a prefix-filtered set join.

Each benchmark item is split into sliding windows of `window_words` words; a shorter item forms a
single window. A window is a set of shingles at known offsets. A matching document must contain all
of them, so the rarest shingle (a prefix of length one) serves as the join key between documents
and windows. Length and position filters prune candidate pairs where the window would be out of
bounds, and the remaining pairs are verified word for word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    array_join,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from cartlake.llm.corpus import document_key, pack_rows, read_corpus
from cartlake.llm.words import apply_text_udf, tokenize
from cartlake.operators.joins import join_lookup, salted_join
from cartlake.sources.scratch import scratch_table

WINDOW_WORDS = 10

_SHINGLE_WORDS = 3
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
# The Bloom filter allocates a few 64-bit cells per shingle, capped at 32 MiB in total.
_CELLS_PER_SHINGLE, _MAX_CELLS = 4, 1 << 22
# Skew threshold: a shingle producing this many probe-window pairs is salted across several tasks.
_HOT_PAIRS = 1_000_000

_WINDOWS_SCHEMA = "array<struct<wording: binary, length: int, shingles: array<long>>>"
_PROBES_SCHEMA = """
    struct<n_words: long, probes: array<struct<shingle: long, position: int, context: binary>>>
"""


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = word_hashes
    for shift in range(1, width):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[shift:]
    return hashes


def _bloom_masks(shingles: np.ndarray) -> np.ndarray:
    """Return a mask of the three bits that each shingle sets in its Bloom filter cell."""
    return (
        1 << (shingles >> 58 & 63)
        | 1 << (shingles >> 52 & 63)
        | 1 << (shingles >> 46 & 63)
    )


@dataclass(frozen=True)
class ShingleFilter:
    """A size-bounded Bloom filter that prunes most corpus shingles before the join.

    It has no false negatives, so a saturated filter slows the job but never loses a match.
    """

    cells: Broadcast
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> "ShingleFilter":
        """Build a filter from the `shingle` column, whose source windows have `length` words."""
        width = least("length", lit(_SHINGLE_WORDS))
        n, widths = shingles.agg(
            approx_count_distinct("shingle"), collect_set(width)
        ).first()
        cells = np.zeros(
            min(1 << (n * _CELLS_PER_SHINGLE).bit_length(), _MAX_CELLS), np.int64
        )

        @arrow_udf("long")
        def compute_masks(values: pa.Array) -> pa.Array:
            return pa.array(_bloom_masks(values.to_numpy()))

        cell = pmod("shingle", lit(len(cells))).alias("cell")
        cell_masks = (
            shingles.groupBy(cell)
            .agg(bit_or(compute_masks("shingle")).alias("marks"))
            .toArrow()
        )
        cells[cell_masks["cell"].to_numpy()] = cell_masks["marks"].to_numpy()
        return cls(shingles.sparkSession.sparkContext.broadcast(cells), widths)

    def passing(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the hash and position of each shingle in `words` that passes the filter."""
        cells = self.cells.value
        word_hashes = _hash_words(words)
        for width in self.widths:
            shingles = _hash_shingles(word_hashes, width)
            (positions,) = np.nonzero(
                _bloom_masks(shingles) & ~cells[shingles & len(cells) - 1] == 0
            )
            yield from zip(
                shingles[positions].tolist(), positions.tolist(), strict=True
            )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each row's `n_words`, `passages` matching benchmark windows, and their `item_ids`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Passages
    have zero-based word offsets `start` and `end` (exclusive) and may overlap. Texts without words
    match nothing. Duplicate rows are preserved, `item_ids` is deduplicated, and items with a null
    ID still produce passages.
    """
    windows, doc_probes, matches = _match_windows(docs, benchmark, window_words)

    # Many items and documents may share a passage. To avoid a many-to-many join explosion, replace
    # each window's item IDs with a digest and expand each distinct set of digests only once.
    window_items = windows.groupBy("wording").agg(
        _collect_sorted_set("item_id").alias("item_ids")
    )
    window_items = window_items.withColumn("owners", _digest("item_ids"))
    passage = struct("start", expr("start + length").alias("end"))
    hits = scratch_table(
        join_lookup(
            matches, window_items.select("wording", "owners"), "wording", "inner"
        )
        .groupBy("key")
        .agg(
            _collect_sorted_set(passage).alias("passages"),
            _collect_sorted_set("owners").alias("all_owners"),
        )
        .withColumn("overlap", _digest("all_owners"))
    )

    contaminated = join_lookup(
        join_lookup(doc_probes, hits, "key", "inner"),
        _item_ids_by_overlap(hits, window_items),
        "overlap",
    )
    clean = join_lookup(doc_probes, hits, "key", "left_anti")
    return contaminated.unionByName(clean, allowMissingColumns=True).select(
        "key.doc_id",
        "n_words",
        coalesce("passages", array()).alias("passages"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def _collect_sorted_set(column: Column | str) -> Column:
    return sort_array(collect_set(column))


def _digest(column: str) -> Column:
    return sha2(to_json(column), 256)


def _item_ids_by_overlap(hits: DataFrame, window_items: DataFrame) -> DataFrame:
    """Resolve each distinct `overlap` digest to its benchmark `item_ids`."""
    digests = hits.select("overlap", explode("all_owners").alias("owners")).distinct()
    resolved = join_lookup(
        digests, window_items.select("owners", "item_ids").distinct(), "owners", "inner"
    )
    items = resolved.select("overlap", explode("item_ids").alias("item_id"))
    return items.groupBy("overlap").agg(
        _collect_sorted_set("item_id").alias("item_ids")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows where `find_passages` finds a match. Duplicate rows are all kept or all dropped."""
    *_, matches = _match_windows(docs, benchmark, window_words)
    contaminated = scratch_table(matches.select("key").distinct())
    return join_lookup(
        pack_rows(docs, document_key()), contaminated, "key", "left_anti"
    ).select("row.*")


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, ...]:
    """Return the benchmark windows, per-document probes and verified matches with positions."""
    windows_col = apply_text_udf(
        partial(_extract_windows, window_words=window_words), _WINDOWS_SCHEMA, "text"
    )
    windows = scratch_table(benchmark.select("item_id", inline(windows_col)))
    prefixes = scratch_table(_rarest_shingles(windows, docs))

    reach = window_words - 1
    probe_fn = partial(
        _extract_probes, prefixes=ShingleFilter.of(prefixes), reach=reach
    )
    extracted = docs.select(
        document_key(), apply_text_udf(probe_fn, _PROBES_SCHEMA, "text").alias("found")
    )
    doc_probes = scratch_table(extracted.select("key", "found.*"))

    probes = doc_probes.select("key", "n_words", inline("probes"))
    return (
        windows,
        doc_probes,
        _verify_candidates(salted_join(probes, prefixes, "shingle", _HOT_PAIRS), reach),
    )


def _verify_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Keep candidates whose window is within the document's bounds and matches word for word."""
    in_bounds = expr(
        "length <= n_words AND position - offset BETWEEN 0 AND n_words - length"
    )
    slice_start = least("position", lit(reach)) - col("offset") + 1
    words = F.slice(split(col("context").cast("string"), " "), slice_start, "length")
    is_equal = array_join(words, " ") == col("wording").cast("string")
    matches = candidates.filter(when(in_bounds, is_equal))
    return matches.selectExpr("key", "position - offset AS start", "length", "wording")


def _extract_windows(text: bytes, window_words: int) -> list[tuple]:
    if not (words := tokenize(text)):
        return []
    length = min(window_words, len(words))
    width = min(_SHINGLE_WORDS, length)
    shingles = _hash_shingles(_hash_words(words), width).tolist()
    return [
        (b" ".join(words[i : i + length]), length, shingles[i : i + length - width + 1])
        for i in range(len(words) - length + 1)
    ]


def _rarest_shingles(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the `shingle` with lowest document frequency and its `offset` per distinct window."""
    shingles = windows.selectExpr(
        "wording", "length", "posexplode(shingles) AS (offset, shingle)"
    )
    bloom_filter = ShingleFilter.of(shingles)

    def extract_candidates(text: bytes) -> list[int]:
        return list({shingle for shingle, _ in bloom_filter.passing(tokenize(text))})

    doc_shingles = docs.select(
        explode(apply_text_udf(extract_candidates, "array<long>", "text")).alias(
            "shingle"
        )
    )
    with_counts = join_lookup(
        shingles, doc_shingles.groupBy("shingle").count(), "shingle"
    )
    rarest = F.min(struct(coalesce("count", lit(0)), "offset", "shingle")).alias(
        "rarest"
    )
    prefixes = with_counts.groupBy("wording", "length").agg(rarest)
    return prefixes.select("wording", "length", "rarest.offset", "rarest.shingle")


def _extract_probes(
    text: bytes, prefixes: ShingleFilter, reach: int
) -> tuple[int, list[tuple]]:
    """Return the word count and each candidate prefix shingle with `reach` words on either side."""
    words = tokenize(text)
    return len(words), [
        (
            shingle,
            position,
            b" ".join(words[max(position - reach, 0) : position + reach + 1]),
        )
        for shingle, position in prefixes.passing(words)
    ]


def contamination_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the number of contaminated words and matched benchmark items per document.

    `items_sha256` is the digest of the matched item IDs, sorted as strings and joined by commas.
    """
    doc_passages = find_passages(
        read_corpus(spark, input_dir), read_corpus(spark, input_dir, "benchmark")
    )
    hit_positions = transform(
        "passages", lambda span: sequence(span["start"], span["end"] - 1)
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return doc_passages.select(
        "doc_id",
        "n_words",
        size(array_distinct(flatten(hit_positions))).cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (size("passages") > 0).alias("contaminated"),
    )
