"""Ranks and running totals over tables too large to sort in one task."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from cartlake.operators.joins import join_null_safe
from cartlake.session import create_small_df
from cartlake.sources.scratch import materialize


def top_n_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows, ranked in `rank_no`. Each task emits only its local top `n`."""
    rank = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank_no"), *df.columns)


def top_n_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, ranked in `rank_no`.

    Spark also applies the limit before the shuffle (`WindowGroupLimit`), so each task shuffles
    at most `n` rows of a skewed group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    *,
    within: Sequence[str] = (),
    accumulate: str | None = None,
) -> DataFrame:
    """Add a 1-based row number, `rank_no`, ordered by `order_by`, which must have no ties.

    `within` lists low-cardinality grouping columns; each group is ranked independently.
    `accumulate` names a non-null column whose `running_total` and `grand_total` are added.

    Rows are range-partitioned and ranked in parallel, with each partition offset by the totals of
    the preceding partitions. Only those totals, one row per partition and group, are collected
    and broadcast.
    """
    sorted_df = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    partitioned_df = materialize(sorted_df.withColumns(position_cols))
    keys = [*within, "_slice"]
    amount = F.sum(accumulate or lit(0))

    totals = partitioned_df.groupBy(keys).agg(
        count("*").alias("_rows"),
        F.min("_place").alias("_first"),
        amount.alias("_amount"),
    )
    schema = totals.withColumn("grand_total", col("_amount")).schema
    offsets = create_small_df(
        df.sparkSession, _compute_offsets(totals.collect()), schema
    )

    rank = expr("_rows + _place - _first + 1").alias("rank_no")
    window = (
        Window.partitionBy(keys)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = (col("_amount") + amount.over(window)).alias("running_total")
    total_cols = [running_total, "grand_total"] if accumulate else []
    return join_null_safe(partitioned_df, broadcast(offsets), keys).select(
        rank, *df.columns, *total_cols
    )


def _compute_offsets(totals: list[Row]) -> list[tuple]:
    """Compute the row and amount offsets of each group and partition, plus the group's total."""
    row_counts, amounts = Counter(), Counter()
    offsets = []
    for *group, partition_id, n_rows, first_row_id, amount in sorted(
        totals, key=lambda row: row["_slice"]
    ):
        group = tuple(group)
        offsets.append(
            (group, partition_id, row_counts[group], first_row_id, amounts[group])
        )
        row_counts[group] += n_rows
        amounts[group] += amount
    return [(*group, *offset, amounts[group]) for group, *offset in offsets]
