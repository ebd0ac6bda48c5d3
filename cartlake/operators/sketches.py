"""Approximate frequent values of a column, computed in one scan without shuffling input rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, spark_partition_id

from cartlake.operators.frames import filter_not_null

# This many counters keep the estimation error below 0.035% of the row count.
_NUM_COUNTERS = 10_000
# Per-task sketches are first merged in this many groups, so no single task receives them all.
_MERGE_GROUPS = 1024


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return each `value` whose estimated count `n` is at least `min_share` of non-null rows."""
    sketches = (
        filter_not_null(df, column)
        .select(column, (spark_partition_id() % _MERGE_GROUPS).alias("_group"))
        .groupBy("_group")
        .agg(
            count("*").alias("n_rows"),
            expr(f"approx_top_k_accumulate(`{column}`, {_NUM_COUNTERS})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that an empty input, which has no sketch to read, yields no row.
    merged_sketch = sketches.groupBy(lit(True)).agg(
        F.sum("n_rows").alias("n_rows"),
        expr(f"approx_top_k_combine(sketch, {_NUM_COUNTERS})").alias("sketch"),
    )
    # Fewer than 2 / min_share values can reach the threshold, so a top-k of that size misses none.
    top_k = expr(f"approx_top_k_estimate(sketch, {round(2 / min_share)})")
    counts = merged_sketch.select("n_rows", inline(top_k).alias("value", "n"))
    return counts.filter(col("n") >= min_share * col("n_rows")).drop("n_rows")
