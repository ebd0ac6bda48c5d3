"""Revenue reports by period, region, product and payment type.

Time-series windows run on daily or monthly aggregates, so their size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    lag,
    lit,
    when,
)

from cartlake.functions.dates import day_of, month_of
from cartlake.functions.numbers import sum_money, zero_if_null, safe_divide
from cartlake.functions.orders import is_delivered, weighted
from cartlake.operators.frames import date_spine, filter_not_null
from cartlake.operators.joins import join_lookup
from cartlake.operators.ranking import top_n_rows_per_group
from cartlake.schemas import PURCHASED_AT, TOTAL
from cartlake.sources.parquet import read_table
from cartlake.sources.scratch import materialize
from cartlake.tables.entities import (
    delivered_items,
    delivered_orders,
    orders_current,
    product_categories,
)
from cartlake.tables.silver import order_values, paid_orders

PEAK_BASELINE_DAYS = 28
PEAK_FACTOR = 2


def _read_sales(
    spark: SparkSession, source_dir: str, *address_columns: str
) -> DataFrame:
    """Read the paid, delivered order rows that the gold region table counts as revenue."""
    return paid_orders(spark, source_dir, *address_columns).filter(is_delivered())


def _sales_measures() -> list[Column]:
    return [
        sum_money(weighted("payment_value")).alias("revenue"),
        count_distinct("order_id").alias("n_orders"),
    ]


def monthly_revenue_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute revenue per state and month, with a running total and month-over-month growth.

    Growth is null if the previous month had no revenue.
    """
    monthly_sales = (
        filter_not_null(_read_sales(spark, source_dir, "customer_state"), PURCHASED_AT)
        .groupBy("customer_state", month_of(PURCHASED_AT).alias("purchase_month"))
        .agg(*_sales_measures())
    )
    state_window = Window.partitionBy("customer_state").orderBy("purchase_month")
    is_consecutive = lag("purchase_month").over(state_window) == add_months(
        "purchase_month", -1
    )
    previous_revenue = when(is_consecutive, lag("revenue").over(state_window))
    return monthly_sales.withColumns(
        {
            "growth": safe_divide(col("revenue"), previous_revenue) - 1,
            "running_revenue": F.sum("revenue").over(state_window).cast(TOTAL),
        }
    )


def revenue_rollup_state_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up revenue and order counts by city, by state and overall.

    `grain` distinguishes subtotal rows from rows with a null city or state.
    """
    grain = (
        when(grouping("customer_state") == 1, "total")
        .when(grouping("customer_city") == 1, "state")
        .otherwise("city")
    )
    return (
        _read_sales(spark, source_dir, "customer_state", "customer_city")
        .rollup("customer_state", "customer_city")
        .agg(grain.alias("grain"), *_sales_measures())
        .select("grain", "customer_state", "customer_city", "revenue", "n_orders")
    )


def daily_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute revenue for every calendar day, with a 7-day moving average and a peak flag.

    A day is a peak if its revenue exceeds twice the mean of the preceding 28 days.
    """
    daily_sales = materialize(
        filter_not_null(_read_sales(spark, source_dir), PURCHASED_AT)
        .groupBy(day_of(PURCHASED_AT).alias("purchase_day"))
        .agg(*_sales_measures())
    )
    series = date_spine(daily_sales, "purchase_day").join(
        daily_sales, "purchase_day", "left"
    )
    series = series.withColumns(
        {name: zero_if_null(name) for name in ("revenue", "n_orders")}
    )

    week_window = Window.orderBy("purchase_day").rowsBetween(-6, 0)
    baseline_window = Window.orderBy("purchase_day").rowsBetween(
        -PEAK_BASELINE_DAYS, -1
    )
    revenue = col("revenue")
    has_baseline = count("*").over(baseline_window) == PEAK_BASELINE_DAYS
    exceeds_threshold = revenue * PEAK_BASELINE_DAYS > PEAK_FACTOR * F.sum(
        revenue
    ).over(baseline_window)
    return series.withColumns(
        {
            "mean_7d": safe_divide(
                F.sum(revenue).over(week_window), count("*").over(week_window)
            ),
            "is_peak": has_baseline & exceeds_threshold,
        }
    )


def top_products_per_category(
    spark: SparkSession, source_dir: str, n: int = 10
) -> DataFrame:
    """Return each category's top `n` products by delivered revenue, with their revenue share."""
    products = materialize(
        filter_not_null(delivered_items(spark, source_dir), "price", "product_id")
        .groupBy("product_id")
        .agg(sum_money("price").alias("revenue"), count("*").alias("n_units"))
        .join(product_categories(spark, source_dir), "product_id")
    )
    category_totals = products.groupBy("category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    top_products = top_n_rows_per_group(
        products, ["category"], [desc("revenue"), asc("product_id")], n
    )
    return top_products.join(category_totals, "category").select(
        "category",
        col("rank_no").cast("bigint"),
        "product_id",
        "revenue",
        "n_units",
        safe_divide(col("revenue"), col("category_revenue")).alias("revenue_share"),
    )


def paid_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate payments for delivered orders across product categories.

    Unlike the gold category table, `paid` includes freight and interest and reconciles with
    payments to the cent. Each order's payments are prorated by `billed` (price plus freight),
    ignoring units with a non-positive charge. Amounts with no English category or no billed items
    go to the null category. Each window partition has one row per category in the order, so its
    size is bounded by the translation table.
    """
    items = filter_not_null(read_table(spark, source_dir, "order_items"), "order_id")
    charge = zero_if_null("price") + zero_if_null("freight_value")
    billed_amounts = (
        join_lookup(
            items.filter(charge > 0),
            product_categories(spark, source_dir),
            "product_id",
        )
        .groupBy("order_id", "category")
        .agg(sum_money(charge).alias("billed"))
    )
    order_window = Window.partitionBy("order_id")
    weight = coalesce("billed", lit(1))
    running_weight = F.sum(weight).over(order_window.orderBy("category"))
    total_weight = F.sum(weight).over(order_window)

    def prorate_cents(amount: Column) -> Column:
        return call_function("div", col("payment_value") * amount * 100, total_weight)

    # Round the running total rather than each allocation, so no cents are lost to rounding.
    cents = prorate_cents(running_weight) - prorate_cents(running_weight - weight)
    return (
        delivered_orders(spark, source_dir)
        .join(order_values(spark, source_dir), "order_id")
        .join(billed_amounts, "order_id", "left")
        .withColumn("cents", cents)
        .groupBy("category")
        .agg(
            count("*").alias("n_orders"),
            sum_money("billed").alias("billed"),
            (sum_money("cents") / 100).cast(TOTAL).alias("paid"),
        )
    )


def payment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute amount, monthly share and mean installments per purchase month and payment type."""
    payments = filter_not_null(
        read_table(spark, source_dir, "order_payments"), "payment_value"
    )
    order_months = filter_not_null(
        orders_current(spark, source_dir), PURCHASED_AT
    ).select("order_id", month_of(PURCHASED_AT).alias("purchase_month"))
    amount = sum_money("payment_value")
    monthly_total = F.sum(amount).over(Window.partitionBy("purchase_month"))
    return (
        join_lookup(payments, order_months, "order_id", "inner")
        .groupBy("purchase_month", "payment_type")
        .agg(
            count("*").alias("n_payments"),
            count_distinct("order_id").alias("n_orders"),
            amount.alias("amount"),
            safe_divide(amount, monthly_total).alias("amount_share"),
            avg("payment_installments").alias("mean_installments"),
        )
    )
