"""Snapshot-based change detection for a source that has no change-tracking columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count_if,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from cartlake.operators.frames import report_per_table
from cartlake.operators.joins import join_lookup
from cartlake.schemas import SOURCE, key_column
from cartlake.session import run_concurrently
from cartlake.sources.scratch import scratch_table
from cartlake.sources.store import TableStore

# Bloom filter size in 64-bit words. It caps the broadcast size and does not affect results.
_BLOOM_FILTER_WORDS = 1 << 18


def find_changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return each changed `key_value`, including null, with its change type and row counts.

    Row order is ignored, but duplicate counts matter. A key's rows are compared by the sums of
    their 128-bit hashes, which are partially aggregated before the shuffle, so each task emits one
    row even for a hot key. Only keys in the buckets from `_find_changed_buckets` are shuffled for
    this comparison.
    """
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to an adjacent column.
    hash_inputs = [
        expr for name in before.columns for expr in (isnull(name), col(name))
    ]
    hashes = [
        xxhash64(lit(seed), *hash_inputs).cast("decimal(20,0)") for seed in (1, 2)
    ]
    sign = col("_sign")
    combined_df = before.withColumn("_sign", lit(-1)).unionByName(
        after.withColumn("_sign", lit(1))
    )
    combined_df = combined_df.withColumn("_bucket", F.hash(key))
    hash1_differs, hash2_differs = (F.sum(row_hash * sign) != 0 for row_hash in hashes)
    candidates = filter_by_keys(
        combined_df, _find_changed_buckets(combined_df, hash_inputs)
    )
    key_stats = candidates.groupBy(col(key).alias("key_value")).agg(
        count_if(sign < 0).alias("n_rows_before"),
        count_if(sign > 0).alias("n_rows_after"),
        (hash1_differs | hash2_differs).alias("differs"),
    )
    change_type = (
        when(col("n_rows_before") == 0, "inserted")
        .when(col("n_rows_after") == 0, "removed")
        .otherwise("changed")
    )
    return key_stats.filter("differs OR n_rows_before != n_rows_after").select(
        "key_value", change_type.alias("change_type"), "n_rows_before", "n_rows_after"
    )


def _find_changed_buckets(
    combined_df: DataFrame, hash_inputs: list[Column]
) -> DataFrame:
    """Return the `_bucket` of each row whose occurrence count differs between the snapshots.

    Each row is shuffled as a 128-bit fingerprint: a 32-bit bucket and a 96-bit hash of its values.
    """
    bucket = shiftleft(col("_bucket").cast("bigint"), 32)
    high_bits = bucket.bitwiseOR(shiftrightunsigned(xxhash64(lit(1), *hash_inputs), 32))
    by_fingerprint = combined_df.groupBy(
        high_bits.alias("head"), xxhash64(lit(2), *hash_inputs)
    )
    mismatches = by_fingerprint.agg(F.sum("_sign").alias("surplus")).filter(
        "surplus != 0"
    )
    return scratch_table(
        mismatches.select(shiftright("head", 32).cast("int").alias("_bucket"))
    )


def diff_snapshots(
    before: TableStore, after: TableStore, order_batch_dir: str | None = None
) -> DataFrame:
    """Run `find_changed_keys` on all nine tables and label the results with `table_name`.

    If `order_batch_dir` is set, the `after` rows of inserted and changed orders are written to
    that new folder as input for `merge_orders`.
    """

    def diff_table(table: str) -> DataFrame:
        return find_changed_keys(
            before.read(table), after.read(table), key_column(table)
        )

    table_diffs = run_concurrently(before.spark, diff_table, SOURCE)
    changes = scratch_table(report_per_table(SOURCE, table_diffs.get))
    if order_batch_dir:
        orders = filter_by_keys(
            after.read("shop_orders"), get_table_keys(changes, "shop_orders")
        )
        orders.write.parquet(order_batch_dir)
    return changes


def get_table_keys(changes: DataFrame, table: str) -> DataFrame:
    """Return the changed keys of one table, aliased to its key column name."""
    table_changes = changes.filter(col("table_name") == table)
    return table_changes.select(col("key_value").alias(key_column(table)))


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Filter `df` with a null-safe semi join on `keys`, or an anti join if `how` is "left_anti".

    Only rows that pass a Bloom filter of the keys are shuffled for the exact comparison.
    """
    join_key = struct(*keys.columns).alias("_key")
    probed_df = _probe_bloom_filter(df, keys)
    lookup_df = keys.distinct().select(join_key, lit(True).alias("_found"))
    # Spark would push a semi or anti join below the Bloom filter and shuffle all rows.
    joined_df = join_lookup(
        probed_df.filter("_passes").select(*df.columns, join_key), lookup_df, "_key"
    )
    if how == "left_semi":
        return joined_df.filter("_found").select(df.columns)
    unmatched_df = joined_df.filter(isnull("_found")).select(df.columns)
    return probed_df.filter("NOT _passes").select(df.columns).union(unmatched_df)


def _probe_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a `_passes` flag that is true for all rows matching `keys` and a few false positives."""
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS)).alias("_word")
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in (40, 48, 56)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = keys.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias("_passes")
    probed_df = df.select("*", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return probed_df.select(*df.columns, might_contain)
