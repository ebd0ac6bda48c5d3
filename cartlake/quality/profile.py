"""Source column profiling: types, nulls, distinct values, ranges and order date checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, length, when

from cartlake import schemas
from cartlake.errors import SchemaMismatchError
from cartlake.functions.dates import parse_timestamp
from cartlake.operators.frames import union_by_name
from cartlake.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    SHIPPED_AT,
    ORDER_DATES,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from cartlake.session import create_small_df
from cartlake.sources.parquet import ParquetFolder, read_table

_CATALOG_SCHEMA = schemas.columns(
    column_no=schemas.INT,
    table_name=schemas.TEXT,
    column_name=schemas.TEXT,
    data_type=schemas.TEXT,
)

# Maps each order date column to the date it must not precede.
_PREDECESSOR = {
    PURCHASED_AT: PURCHASED_AT,
    APPROVED_AT: PURCHASED_AT,
    SHIPPED_AT: APPROVED_AT,
    DELIVERED_AT: SHIPPED_AT,
    ESTIMATED_DELIVERY_AT: PURCHASED_AT,
}


def aggregate_columns(
    df: DataFrame, metrics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compute the named SQL aggregates in `metrics` in one scan, with one row per `column_name`."""

    def build_struct_expr(column: str) -> str:
        fields = ", ".join(
            f"{agg_expr} AS {name}" for name, agg_expr in metrics[column].items()
        )
        return f"struct('{column}' AS column_name, {fields})"

    summary_df = df.selectExpr(
        f"array({', '.join(map(build_struct_expr, metrics))}) AS summaries"
    )
    return summary_df.select(inline("summaries"))


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column: type, row, null and exact distinct counts, max length and numeric range.

    All metrics derive from value frequencies, so one scan and one pre-aggregated shuffle cover
    every column of every table. The shuffle identifies columns by index rather than by name.
    """
    catalog, unpivoted_dfs = [], []
    for table, df in tables.items():
        string_casts = ", ".join(f"string(`{name}`)" for name in df.columns)
        exploded_df = df.selectExpr(
            f"posexplode(array({string_casts})) AS (position, value)"
        )
        unpivoted_dfs.append(
            exploded_df.selectExpr(f"position + {len(catalog)} AS column_no", "value")
        )
        catalog += [(table, name, data_type) for name, data_type in df.dtypes]

    value = col("value")
    numeric_value = col("value").try_cast("double")
    string_indices = [
        i for i, (_, _, data_type) in enumerate(catalog) if data_type == "string"
    ]
    is_string = col("column_no").isin(string_indices)
    value_counts_df = union_by_name(unpivoted_dfs).groupBy("column_no", "value").count()
    metrics_df = value_counts_df.groupBy("column_no").agg(
        F.sum("count").alias("n_rows"),
        F.sum(when(value.isNull(), col("count"))).alias("n_null"),
        count(value).alias("n_distinct"),
        F.max(when(is_string, length(value))).alias("max_length"),
        F.min(when(~is_string, numeric_value)).alias("min_value"),
        F.max(when(~is_string, numeric_value)).alias("max_value"),
    )
    catalog_df = create_small_df(
        spark, [(i, *column) for i, column in enumerate(catalog)], _CATALOG_SCHEMA
    )
    profile_df = catalog_df.join(metrics_df, "column_no", "left").drop("column_no")
    return profile_df.fillna(0, ["n_rows", "n_null", "n_distinct"])


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute per-column control totals to reconcile a loaded table with its source export."""

    def build_metrics(name: str, data_type: str) -> dict[str, str]:
        is_string = data_type == "string"
        return {
            "n_rows": "count(*)",
            "n_null": f"count(*) - count({name})",
            "n_chars": (
                f"coalesce(sum(length({name})), 0)" if is_string else "bigint(NULL)"
            ),
            "total": f"CAST({'NULL' if is_string else f'sum({name})'} AS decimal(38, 8))",
        }

    return aggregate_columns(
        df, {name: build_metrics(name, dtype) for name, dtype in df.dtypes}
    )


def quality_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every source column. Raise if a name or type differs from the declared schema."""
    source = ParquetFolder(spark, source_dir)
    if mismatches := [
        mismatch for table in schemas.SOURCE for mismatch in source.departures(table)
    ]:
        raise SchemaMismatchError(mismatches)
    return profile_tables(
        spark, {table: source.read(table) for table in schemas.SOURCE}
    )


def quality_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report null, unparseable and out-of-sequence values for each order date column."""
    orders = read_table(spark, source_dir, "shop_orders").select(*ORDER_DATES)
    parsed_df = orders.withColumns(
        {f"{date}_read": parse_timestamp(date) for date in ORDER_DATES}
    )

    def build_metrics(raw_col: str) -> dict[str, str]:
        parsed_col = f"{raw_col}_read"
        predecessor_col = f"{_PREDECESSOR[raw_col]}_read"
        return {
            "n_null": f"count(*) - count({raw_col})",
            "n_unreadable": f"count({raw_col}) - count({parsed_col})",
            "n_readable": f"count({parsed_col})",
            "earliest": f"min({parsed_col})",
            "latest": f"max({parsed_col})",
            "n_out_of_sequence": f"count_if({parsed_col} < {predecessor_col})",
        }

    return aggregate_columns(
        parsed_df, {date: build_metrics(date) for date in ORDER_DATES}
    )
