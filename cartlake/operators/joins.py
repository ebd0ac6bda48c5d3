"""Joins that handle key skew.

Use a plain `DataFrame.join` for one-to-one joins, `join_lookup` for many-to-one joins, and
`salted_join` (inner) or `fan_out` (left) for many-to-many joins. None of them forces a broadcast:
Spark broadcasts based on the measured size and otherwise falls back to a shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sqrt,
    xxhash64,
)

from cartlake.operators.frames import filter_not_null
from cartlake.sources.scratch import scratch_table

KeyFilter = Callable[[DataFrame], DataFrame]

# Up to this many matches per row, output size tracks input size, which AQE uses to split partitions.
_FANOUT_THRESHOLD = 4
_TILES_PER_HOT_KEY = 10
_SALT_BUCKETS_PER_TASK = 8
_MIN_TASKS = 32
_MAX_IN_LIST_KEYS = 200
_MAX_BROADCAST_BYTES = 32 << 20


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def join_lookup(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup `table` with few rows per join key.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from
    the join's own shuffles and no downstream step relies on the join's partitioning. A join to a
    table just grouped by the same key does not qualify, so the hot key ends up in one task. Joining
    on `greatest(key, key)`, which equals the key but is opaque to the optimizer, forces dedicated
    shuffles so that the split applies. Two consecutive lookups on the same key would still share a
    shuffle, so join their lookup tables first. Null keys never match.
    """
    keys = _as_list(on)
    aliases = {key: f"_other_{key}" for key in keys}
    if how in ("inner", "left_semi"):
        df = filter_not_null(df, *keys)
    lookup_df = filter_not_null(table, *keys).withColumnsRenamed(aliases)
    conditions = (
        f"greatest(`{key}`, `{key}`) = greatest(`{alias}`, `{alias}`)"
        for key, alias in aliases.items()
    )
    return df.join(lookup_df, expr(" AND ".join(conditions)), how).drop(
        *aliases.values()
    )


def fan_out(
    df: DataFrame, table: DataFrame, key: str, min_hot_rows: int = 10_000
) -> DataFrame:
    """Run `salted_join` as a left join. Hot keys always have a match, so they are safe to salt."""
    return _salted_join(df, table, [key], "left", min_hot_rows)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    min_hot_rows: int = 10_000,
) -> DataFrame:
    """Run a salted inner join for many-to-many keys, where the output is larger than the input.

    AQE only sees input sizes, so rows are counted per key on both sides. Each key that produces at
    least `min_hot_rows` rows is split into a grid of tiles (salt buckets), sized by the product of
    its counts. The tiles are spread over a fixed number of partitions, which AQE does not coalesce.
    Other keys use a regular join. Counting triggers jobs eagerly, so materialize expensive inputs.
    """
    return _salted_join(left, right, _as_list(on), "inner", min_hot_rows)


def _salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, min_hot_rows: int
) -> DataFrame:
    def count_by_key(df: DataFrame, count_col: str) -> DataFrame:
        return (
            filter_not_null(df, *keys)
            .groupBy(*keys)
            .agg(count("*").cast("double").alias(count_col))
        )

    high_fanout_keys = count_by_key(right, "_right").filter(
        col("_right") > _FANOUT_THRESHOLD
    )
    if high_fanout_keys.isEmpty():
        return join_lookup(left, right, keys, how)
    key_counts = high_fanout_keys.join(count_by_key(left, "_left"), keys)
    hot_keys = scratch_table(key_counts.filter(expr("_left * _right") >= min_hot_rows))
    if hot_keys.isEmpty():
        return join_lookup(left, right, keys, how)

    n_partitions = max(
        int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_TASKS
    )
    target_tiles = expr("_left * _right") * _TILES_PER_HOT_KEY / min_hot_rows
    n_tiles = least(target_tiles, lit(_SALT_BUCKETS_PER_TASK * n_partitions))
    ideal_left_splits = sqrt(n_tiles * expr("_left / _right"))
    salt_grids = hot_keys.withColumn(
        "_down", ceil(least(ideal_left_splits, n_tiles, "_left"))
    )
    salt_grids = salt_grids.select(
        *keys, "_down", ceil(n_tiles / col("_down")).alias("_across")
    )

    salted_keys = [*keys, "_tile_down", "_tile_across"]
    salted_left, salted_right = (
        _salt_hot_rows(df, salt_grids, keys, salt_axis, replication_axis)
        .repartition(n_partitions, *salted_keys)
        .select(
            *df.columns,
            *salted_keys[-2:],
            expr("explode(sequence(1, _copies)) AS _copy"),
        )
        .drop("_copy")
        for df, salt_axis, replication_axis in (
            (left, "down", "across"),
            (right, "across", "down"),
        )
    )
    cold_left, cold_right = (
        join_lookup(df, hot_keys, keys, "left_anti") for df in (left, right)
    )
    joined = join_lookup(cold_left, cold_right, keys, how)
    return joined.union(
        salted_left.join(salted_right, salted_keys).select(joined.columns)
    )


def _salt_hot_rows(
    df: DataFrame,
    salt_grids: DataFrame,
    keys: list[str],
    salt_axis: str,
    replication_axis: str,
) -> DataFrame:
    """Salt the rows of hot keys along `salt_axis` and replicate them along `replication_axis`.

    Duplicate rows would hash to the same bucket, so they are counted and their `_copies` are
    distributed round-robin. Unlike a random salt, this is deterministic across task retries.
    """
    grouped = join_lookup(df, salt_grids, keys, "inner").groupBy(
        *df.columns, "_down", "_across"
    )
    with_offsets = grouped.agg(count("*").alias("_n")).withColumn(
        "_turn", expr(f"explode(sequence(0, least(_n, _{salt_axis}) - 1))")
    )
    base_salt = pmod(xxhash64(*df.columns), f"_{salt_axis}")
    return with_offsets.select(
        *df.columns,
        pmod(base_salt + col("_turn"), f"_{salt_axis}").alias(f"_tile_{salt_axis}"),
        expr(
            f"explode(sequence(0, _{replication_axis} - 1)) AS _tile_{replication_axis}"
        ),
        expr(f"_n div _{salt_axis} + int(_turn < _n % _{salt_axis}) AS _copies"),
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, so that null keys match each other as they do in `groupBy`."""
    aliases = {key: f"_other_{key}" for key in _as_list(on)}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def build_key_filter(batch: DataFrame, key: str) -> KeyFilter:
    """Return a function that filters a large table to rows whose `key` is in `batch` (null-safe).

    The strategy depends on the number and size of the keys. A small set becomes an IN predicate
    pushed down to the Parquet scan, which skips most of a table sorted by that key. A larger set is
    broadcast. The table is shuffled only if the keys are too large to broadcast.
    """
    keys = batch.select(key).distinct()
    key_bytes = coalesce(octet_length(col(key).cast("string")), lit(0)) + 16
    n_keys, n_bytes = keys.agg(count("*"), F.sum(key_bytes)).fillna(0).first()
    if n_bytes > _MAX_BROADCAST_BYTES:
        return lambda table: join_null_safe(table, keys, key, "left_semi")
    if n_keys > _MAX_IN_LIST_KEYS:
        return lambda table: join_null_safe(table, broadcast(keys), key, "left_semi")
    values = [value for (value,) in filter_not_null(keys, key).collect()]
    predicate = col(key).isin(values) | (isnull(key) & lit(len(values) < n_keys))
    return lambda table: table.filter(predicate)
