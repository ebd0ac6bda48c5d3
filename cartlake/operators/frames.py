"""Helpers for filtering and combining DataFrames."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, explode, lit, sequence


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows predicate pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def report_per_table(
    tables: Iterable[str], report_fn: Callable[[str], DataFrame]
) -> DataFrame:
    """Run `report_fn` for each table and union the results, with `table_name` as first column."""
    return union_by_name(
        report_fn(table).select(lit(table).alias("table_name"), "*") for table in tables
    )


def date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per date from the minimum to the maximum of `date_col`, inclusive."""
    date_range = df.agg(
        F.min(date_col).alias("first"),
        datediff(F.max(date_col), F.min(date_col)).alias("length"),
    )
    offsets = date_range.select(
        "first", explode(sequence(lit(0), "length")).alias("offset")
    )
    return offsets.select(date_add("first", col("offset")).alias(date_col))
