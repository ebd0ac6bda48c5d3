"""Reconciliation reports that find and explain monetary discrepancies between tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from cartlake.functions.numbers import sum_money, zero_if_null
from cartlake.functions.orders import is_delivered
from cartlake.operators.frames import filter_not_null
from cartlake.schemas import TOTAL
from cartlake.sources.parquet import read_table
from cartlake.tables.entities import delivered_items
from cartlake.tables.silver import silver_products_translated, weighted_orders


def reconcile_payments_with_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose payments differ from price plus freight, or that lack either side."""
    items = filter_not_null(read_table(spark, source_dir, "order_items"), "order_id")
    payments = filter_not_null(
        read_table(spark, source_dir, "order_payments"), "order_id"
    )
    item_total = zero_if_null("price") + zero_if_null("freight_value")
    billed_df = items.groupBy("order_id").agg(sum_money(item_total).alias("billed"))
    paid_df = payments.groupBy("order_id").agg(sum_money("payment_value").alias("paid"))

    billed, paid = col("billed"), col("paid")
    finding = (
        when(billed.isNull(), "no_items")
        .when(paid.isNull(), "no_payments")
        .when(paid > billed, "overpaid")
        .otherwise("underpaid")
    )
    return (
        billed_df.join(paid_df, "order_id", "full")
        .filter(~billed.eqNullSafe(paid))
        .withColumn(
            "difference", (zero_if_null(paid) - zero_if_null(billed)).cast(TOTAL)
        )
        .withColumn("finding", finding)
    )


def reconcile_gold_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bucket all source payments by how many times the gold region table counts them.

    `source_value` sums to total payments, and `gold_value` to the revenue reported in gold.
    """
    payments = (
        read_table(spark, source_dir, "order_payments")
        .groupBy("order_id")
        .agg(count("*").alias("n_payments"), sum_money("payment_value").alias("value"))
    )
    order_weights = (
        weighted_orders(spark, source_dir)
        .groupBy("order_id")
        .agg(F.sum(when(is_delivered(), col("weight")).otherwise(0)).alias("times"))
    )

    times_counted = col("times")
    bucket = (
        when(times_counted.isNull(), "no_order")
        .when(times_counted == 0, "not_delivered")
        .when(times_counted == 1, "counted_once")
        .otherwise("counted_repeatedly")
    )
    return (
        payments.join(order_weights, "order_id", "left")
        .groupBy(bucket.alias("bucket"))
        .agg(
            F.sum("n_payments").alias("n_payments"),
            sum_money("value").alias("source_value"),
            sum_money(col("value") * times_counted).alias("gold_value"),
        )
    )


def untranslated_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the delivered revenue excluded from the gold category table, by cause.

    Rows with the cause 'no_translation' list the categories that need a translation to be included.
    """
    sales = (
        delivered_items(spark, source_dir)
        .groupBy("product_id")
        .agg(count("*").alias("n_units"), F.sum("price").alias("revenue"))
    )
    products = silver_products_translated(spark, source_dir).withColumn(
        "known", lit(True)
    )
    cause = (
        when(col("known").isNull(), "unknown_product")
        .when(col("product_category_name").isNull(), "no_category")
        .otherwise("no_translation")
    )
    return (
        sales.join(products, "product_id", "left")
        .filter(col("product_category_name_english").isNull())
        .groupBy(cause.alias("cause"), "product_category_name")
        .agg(
            F.sum("n_units").alias("n_units"),
            count("product_id").alias("n_products"),
            sum_money("revenue").alias("revenue"),
        )
    )
