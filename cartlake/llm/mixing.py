"""Source mixing at target weights using Efraimidis-Spirakis weighted sampling.

Each source first contributes as many full epochs as fit its target. For the remainder, every
document gets an exponentially distributed key divided by its quality weight, and documents are
selected in ascending key order until the word budget is filled. This yields one cutoff key per
source, so the mix is applied to the texts in the partitions where they are read.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    map_from_arrays,
    monotonically_increasing_id,
    nanvl,
    posexplode,
    regexp_extract_all,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from cartlake.llm.corpus import document_key, empty_if_null, pack_rows, read_corpus
from cartlake.llm.spans import bind
from cartlake.operators.joins import join_lookup
from cartlake.operators.ranking import rank_rows
from cartlake.sources.scratch import scratch_table

type SourceWeights = Callable[[DataFrame], DataFrame]


def cycling_weights(weights: Sequence[float]) -> SourceWeights:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weight = lit([float(w) for w in weights])[(col("rank_no") - 1) % len(weights)]
        return rank_rows(sources_df, [asc_nulls_last("source")]).withColumn(
            "weight", weight
        )

    return add_weights


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> SourceWeights:
    """Assign weights by source name, defaulting to `others` for unlisted sources."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weight_map = map_from_arrays(
            lit(list(weights)), lit([float(w) for w in weights.values()])
        )
        return sources_df.withColumn(
            "weight", coalesce(weight_map[col("source")], lit(others))
        )

    return add_weights


def lexical_variety(words: Column) -> Column:
    """Compute Herdan's C (log distinct words / log words): near 1 for prose, low for repetition."""
    return try_divide(log1p(F.size(array_distinct(words))), log1p(F.size(words)))


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    The total budget is `volume` times the corpus word count, split between sources by the `weight`
    column that `source_weights` adds. Each source is capped at `max_epochs` times its own word
    count, and any excess is redistributed to the others by weight. `quality` maps a document's
    words to its sampling weight and may also reference its other columns. Documents with null,
    zero or negative quality are sampled last.
    """

    source_weights: SourceWeights = cycling_weights((3, 1, 2))
    volume: float = 1.5
    max_epochs: float = 2.0
    quality: Callable[[Column], Column] = lexical_variety
    seed: int = 42


def plan_mix(docs_df: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row's `size` in words, its source's `source_size` and `target`, and its `copies`.

    Documents are never split, so a source misses its target by at most half a document. Null is
    treated as a separate source, and texts without words are never sampled. Rows with the same id
    and text share a sampling key; if the cutoff falls on that key, only as many are selected as the
    target requires. The result does not depend on row order.
    """
    keyed_df = _materialize_sampling_keys(docs_df, config)
    return _with_copies(keyed_df, _compute_quotas(keyed_df, config)).select(
        "row.doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs_df: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Build the mix described by `plan_mix`, with one row per copy and a zero-based `epoch`.

    Any existing `epoch` column is replaced.
    """
    quotas_df = _compute_quotas(_materialize_sampling_keys(docs_df, config), config)
    keyed_df = pack_rows(docs_df.drop("epoch"), *_sampling_columns(config)).select(
        "row", "origin", "draw.*"
    )
    epochs = posexplode(array_repeat(lit(True), "copies")).alias("epoch", "taken")
    return (
        _with_copies(keyed_df, quotas_df).select("row", epochs).select("row.*", "epoch")
    )


def _sampling_columns(config: MixConfig) -> list[Column]:
    """Return a null-safe source join key and a struct of the document's `size` and `draw_key`."""
    hash_bits = shiftrightunsigned(xxhash64(lit(config.seed), document_key()), 12)
    exponential = -log((hash_bits + 0.5) / 2**52)

    def build_sampling_struct(words: Column) -> Column:
        weight = greatest(nanvl(config.quality(words), lit(0.0)), lit(1e-100))
        size = F.size(words).cast("long").alias("size")
        return struct(size, (exponential / weight).alias("draw_key"))

    words = regexp_extract_all(empty_if_null("text"), lit(r"[^\x20\x09-\x0D]+"), 0)
    return [
        struct("source").alias("origin"),
        bind(words, build_sampling_struct).alias("draw"),
    ]


def _materialize_sampling_keys(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    keyed_df = docs_df.select(struct("doc_id").alias("row"), *_sampling_columns(config))
    return scratch_table(keyed_df.select("row", "origin", "draw.*"))


def _with_copies(keyed_df: DataFrame, quotas_df: DataFrame) -> DataFrame:
    """Add the number of `copies` of each row, based on its source's quota.

    Rows tied at a source's cutoff key are materialized with unique tiebreaker keys and resolved
    with a second cutoff.
    """
    with_quotas_df = join_lookup(keyed_df, quotas_df, "origin")
    if (
        tied_budgets_df := quotas_df.filter("is_shared").select("origin", "rest")
    ).isEmpty():
        return _count_copies(with_quotas_df)
    is_tied = expr("draw_key <=> last_key AND is_shared")
    tiebreaker = struct(
        xxhash64(col("row").cast("string")), monotonically_increasing_id()
    )
    tied_df = with_quotas_df.filter(is_tied).drop("last_key", "takes_last")
    rekeyed_df = scratch_table(tied_df.withColumn("draw_key", tiebreaker))
    resolved_df = join_lookup(
        rekeyed_df, _find_cutoffs(rekeyed_df, tied_budgets_df), "origin"
    )
    return _count_copies(with_quotas_df.filter(~is_tied)).unionByName(
        _count_copies(resolved_df)
    )


def _count_copies(with_quotas_df: DataFrame) -> DataFrame:
    is_sampled = expr("draw_key < last_key OR draw_key = last_key AND takes_last")
    copies = when(col("size") > 0, col("epochs") + is_sampled.cast("int")).otherwise(0)
    return with_quotas_df.select(
        "row", "origin", "size", "source_size", "target", copies.alias("copies")
    )


def _compute_quotas(keyed_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target as full `epochs` plus a cutoff key for the partial epoch."""
    sizes_df = keyed_df.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    sources_df = scratch_table(config.source_weights(sizes_df))
    remainder = try_mod("target", "source_size")
    targets_df = sources_df.withColumn(
        "target", _target_size(sources_df, config)
    ).select(
        struct("source").alias("origin"),
        "source_size",
        "target",
        F.round(try_divide(col("target") - remainder, "source_size"))
        .cast("int")
        .alias("epochs"),
        remainder.alias("rest"),
    )
    cutoffs_df = _find_cutoffs(keyed_df, targets_df.select("origin", "rest"))
    return scratch_table(targets_df.drop("rest").join(cutoffs_df, "origin", "left"))


def _target_size(sources_df: DataFrame, config: MixConfig) -> Column:
    """Compute each source's target word count by water-filling.

    The words per unit of weight are increased until uncapped sources cover the remaining budget.
    """
    max_size = col("source_size") * float(config.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = max_size <= words_per_weight * col("weight")
        remaining_budget = config.volume * F.sum("source_size") - F.sum(
            when(is_capped, max_size).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_words_per_weight = sources_df.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return least(max_size, words_per_weight * col("weight"))
        words_per_weight = next_words_per_weight


def _find_cutoffs(keyed_df: DataFrame, budgets_df: DataFrame) -> DataFrame:
    """Find each source's `last_key`, where cumulative words exceed `rest`, and whether to include it.

    Keys are range-partitioned, so a large source spans many partitions. Prefix sums over partition
    totals locate the one containing the cutoff, and only that one needs a row-level running sum.
    """
    aggregations = F.sum("size").alias("size"), (count("*") > 1).alias("is_shared")
    key_totals_df = keyed_df.groupBy("origin", "draw_key").agg(*aggregations)
    partitioned_df = key_totals_df.repartitionByRange("origin", "draw_key")
    materialized_df = scratch_table(
        partitioned_df.withColumn("slice", spark_partition_id())
    )
    partition_totals_df = materialized_df.groupBy("origin", "slice").agg(
        F.sum("size").alias("size")
    )

    boundary_partitions_df = _find_boundary_slice(
        partition_totals_df.join(budgets_df, "origin"), "slice"
    ).drop("size")
    cutoff_keys_df = _find_boundary_slice(
        join_lookup(
            materialized_df, boundary_partitions_df, ["origin", "slice"], "inner"
        ),
        "draw_key",
    )
    return cutoff_keys_df.selectExpr(
        "origin",
        "draw_key AS last_key",
        "rest >= size / 2 AS takes_last",
        "is_shared",
        "rest",
    )


def _find_boundary_slice(totals_df: DataFrame, order_col: str) -> DataFrame:
    """Return the row where each source's `rest` budget runs out, with the budget left before it."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("origin").orderBy(order_col)
    ) - col("size")
    return totals_df.withColumn("rest", col("rest") - preceding_size).filter(
        "rest >= 0 AND rest < size"
    )


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words `taken` per document in the default mix, with its source's size and target."""
    return plan_mix(read_corpus(spark, folder)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
