"""Validation rules for quarantining rows. Each adds a rejection reason, null for valid rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, greatest, lit, nullif, when

from cartlake.functions.dates import is_unreadable
from cartlake.operators.joins import join_lookup
from cartlake.schemas import ORDER_DATES


def validate_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the first rejection `reason` to each order. Missing dates and duplicates are allowed."""
    reason = (
        when(col("order_id").isNull(), "null_order_id")
        .when(col("customer_id_found").isNull(), "missing_customer")
        .when(greatest(*map(is_unreadable, ORDER_DATES)), "unreadable_date")
    )
    flagged_df = _flag_parent_exists(orders, customers, "customer_id")
    return flagged_df.select(*orders.columns, reason.alias("reason"))


def validate_order_items(
    items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Add all rejection `reasons` to each item as a comma-separated string."""
    flagged_df, reason_exprs = items, []
    for entity, parent_df in {
        "order": orders,
        "product": products,
        "seller": sellers,
    }.items():
        flagged_df = _flag_parent_exists(flagged_df, parent_df, f"{entity}_id")
        reason_exprs.append(
            when(col(f"{entity}_id_found").isNull(), f"missing_{entity}")
        )
    reason_exprs.append(when(is_unreadable("shipping_limit_date"), "unreadable_date"))
    reasons = nullif(concat_ws(",", *reason_exprs), lit(""))
    return flagged_df.select(*items.columns, reasons.alias("reasons"))


def _flag_parent_exists(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    return join_lookup(
        df, parent_df.select(key).distinct().withColumn(f"{key}_found", lit(True)), key
    )
