"""Deterministic row deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, row_number


def nulls_last(*order_by: str) -> Column:
    """Build a nulls-last struct sort key for `min` or `min_by` from columns or SQL expressions."""
    fields = ", ".join(f"isnull({expr}), {expr}" for expr in order_by)
    return F.expr(f"struct({fields})")


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted ascending by `order_by` then other columns, nulls last.

    Spark also applies the limit before the shuffle (a partial `WindowGroupLimit`), so each task
    shuffles only one row for a hot key.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    window = Window.partitionBy(*keys).orderBy(*map(asc_nulls_last, sort_cols))
    ranked = df.withColumn("_rank", row_number().over(window))
    return ranked.filter("_rank = 1").drop("_rank")
