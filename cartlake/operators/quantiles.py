"""Exact medians and percentiles that never collect all of a group's values in one task.

Spark's built-in `percentile` holds all distinct values of a group in memory. Here, a first pass
counts the rows in each bucket of the value range, and a second sorts only the distinct values of
the buckets that contain a requested position. Values must be integers or decimals, so the number
of distinct values per bucket is bounded regardless of group size.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, when
from pyspark.sql.types import DecimalType, IntegralType

from cartlake.operators.frames import filter_not_null
from cartlake.operators.joins import join_null_safe

VALUES_PER_BUCKET = 100_000


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Column],
    values_per_bucket: int = VALUES_PER_BUCKET,
    repeats: bool = True,
) -> DataFrame:
    """Compute the count `n`, sum `total` and order statistics of each group's non-null values.

    `positions` maps each output column to a zero-based position in ascending order, expressed in
    terms of the column `n`. Duplicate values are pre-aggregated before the shuffle; set `repeats`
    to False to skip this when there are too few duplicates to benefit.
    """
    bucket_width = values_per_bucket * _resolution(df, value_col)
    bucket = floor(col(value_col).cast("double") / bucket_width).alias("_band")
    bucketed = filter_not_null(df, value_col).select(*keys, value_col, bucket)
    if repeats:
        counts = bucketed.groupBy(bucketed.columns).count()
    else:
        counts = bucketed.withColumn("count", lit(1))

    window = Window.partitionBy(*keys)
    size = col("_size")
    rows_before = F.sum(size).over(window.orderBy("_band")) - size
    position_filters = (
        _contains_position("_start", "_size", position)
        for position in positions.values()
    )
    target_buckets = (
        counts.groupBy(*keys, "_band")
        .agg(
            F.sum("count").alias("_size"),
            F.sum(col(value_col) * col("count")).alias("total"),
        )
        .withColumns(
            {"n": F.sum(size).over(window), "total": F.sum("total").over(window)}
        )
        .withColumn("_start", rows_before)
        .filter(reduce(operator.or_, position_filters))
        .withColumn("_skipped", col("_start") - rows_before)
    )

    position_aggs = [
        F.max(
            when(_contains_position("_start", "_size", position), col(value_col))
        ).alias(name)
        for name, position in positions.items()
    ]
    passthrough_aggs = [F.max(name).alias(name) for name in ("n", "total")]
    return (
        join_null_safe(counts, target_buckets, [*keys, "_band"])
        .groupBy(*keys, value_col, "_skipped")
        .agg(F.sum("count").alias("_size"), *passthrough_aggs)
        .withColumn(
            "_start",
            col("_skipped") + F.sum(size).over(window.orderBy(value_col)) - size,
        )
        .groupBy(*keys)
        .agg(*passthrough_aggs, *position_aggs)
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, repeats: bool = True
) -> DataFrame:
    """Return each group's count `n` and `median`. Decimal input yields an unrounded decimal."""
    midpoint = (col("n") - 1) / 2
    positions = {"low": floor(midpoint), "high": ceil(midpoint)}
    order_stats = compute_order_statistics(
        df, keys, value_col, positions, repeats=repeats
    )
    return order_stats.select(
        *keys, "n", ((col("low") + col("high")) / 2).alias("median")
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return each group's count `n`, `mean` and a linearly interpolated percentile per fraction."""
    positions, percentiles = {}, []
    for name, fraction in fractions.items():
        position = (col("n") - 1) * fraction
        positions |= {f"{name}_low": floor(position), f"{name}_high": ceil(position)}
        low = col(f"{name}_low").cast("double")
        high = col(f"{name}_high").cast("double")
        percentiles.append(
            (low + (high - low) * (position - floor(position))).alias(name)
        )
    mean = col("total").cast("double") / col("n")
    order_stats = compute_order_statistics(df, keys, value_col, positions)
    return order_stats.select(*keys, "n", mean.alias("mean"), *percentiles)


def _contains_position(start_col: str, size_col: str, position: Column) -> Column:
    return (col(start_col) <= position) & (position < col(start_col) + col(size_col))


def _resolution(df: DataFrame, value_col: str) -> float:
    """Return the smallest possible difference between two distinct values of the column."""
    data_type = df.schema[value_col].dataType
    if isinstance(data_type, DecimalType):
        return 10.0**-data_type.scale
    if isinstance(data_type, IntegralType):
        return 1.0
    raise TypeError(
        f"{value_col} must be an integer or a decimal, not {data_type.simpleString()}"
    )
