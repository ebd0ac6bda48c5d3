"""Detection of distribution drift in the source data, which row-level checks cannot catch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, inline, lag, min_by, struct

from cartlake.functions.dates import month_of
from cartlake.operators.dedup import nulls_last
from cartlake.operators.frames import union_by_name, filter_not_null
from cartlake.operators.joins import join_lookup
from cartlake.schemas import PURCHASED_AT
from cartlake.sources.parquet import read_table
from cartlake.sources.scratch import scratch_table
from cartlake.tables.entities import customer_profiles, orders_current

# Columns monitored for drift in tables that reference an order.
_MONITORED_COLUMNS = {
    "order_payments": ["payment_type", "payment_installments"],
    "order_reviews": ["review_score"],
}
_GROUP_KEYS = ["column_name", "purchase_month"]


def measure_drift(unpivoted_df: DataFrame) -> DataFrame:
    """Compare the `value` distribution per `column_name` and `purchase_month` to the prior month.

    `drift` is the total variation distance: the share of rows that would have to change value to
    restore the prior distribution. `rising_value` is the value whose share increased the most, and
    `rise` is that increase. Months with no data for the preceding month are omitted.
    """
    counts = scratch_table(unpivoted_df.groupBy(*_GROUP_KEYS, "value").count())
    month = col("purchase_month")
    previous_month = lag(month).over(Window.partitionBy("column_name").orderBy(month))
    totals = counts.groupBy(_GROUP_KEYS).agg(F.sum("count").alias("n_rows"))
    consecutive_months = totals.withColumn(
        "follows", previous_month == add_months(month, -1)
    ).filter("follows")

    # Add each value's share to its own month and subtract it from the next to get the delta.
    share = col("count") / col("n_rows")
    signed_shares = [
        struct(
            add_months(month, offset).alias("purchase_month"),
            signed_share.alias("share"),
        )
        for offset, signed_share in enumerate([share, -share])
    ]
    share_deltas = (
        join_lookup(counts, totals, _GROUP_KEYS)
        .select("column_name", "value", inline(array(signed_shares)))
        .groupBy(*_GROUP_KEYS, "value")
        .agg(F.sum("share").alias("shift"))
    )
    return (
        join_lookup(share_deltas, consecutive_months, _GROUP_KEYS, "inner")
        .groupBy(*_GROUP_KEYS, "n_rows")
        .agg(
            (F.sum(F.abs("shift")) / 2).alias("drift"),
            min_by("value", nulls_last("-round(shift, 12)", "value")).alias(
                "rising_value"
            ),
            F.max("shift").alias("rise"),
        )
    )


def quality_monthly_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report month-over-month drift in order status, customer state, payments and review scores."""

    def unpivot_columns(df: DataFrame, id_col: str, value_cols: list[str]) -> DataFrame:
        string_df = df.select(
            id_col, *(col(name).cast("string") for name in value_cols)
        )
        return string_df.unpivot(id_col, value_cols, "column_name", "value")

    dated_orders = filter_not_null(orders_current(spark, source_dir), PURCHASED_AT)
    orders = dated_orders.withColumn("purchase_month", month_of(PURCHASED_AT))
    orders_with_customers = join_lookup(
        orders, customer_profiles(spark, source_dir), "customer_id"
    )
    order_values = unpivot_columns(
        orders_with_customers, "purchase_month", ["order_status", "customer_state"]
    )
    child_values = union_by_name(
        unpivot_columns(read_table(spark, source_dir, table), "order_id", value_cols)
        for table, value_cols in _MONITORED_COLUMNS.items()
    )
    dated_child_values = join_lookup(child_values, orders, "order_id", "inner").select(
        order_values.columns
    )
    return measure_drift(order_values.union(dated_child_values))
