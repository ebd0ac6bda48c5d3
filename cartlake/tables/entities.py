"""Deduplicated entity tables with one row per order, customer, seller and product.

Joins to these tables never fan out. Reports beyond the gold tables rely on this guarantee.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cartlake.functions.dates import parse_timestamp
from cartlake.functions.orders import delivery_delay, is_delivered
from cartlake.operators.dedup import deduplicate, nulls_last
from cartlake.operators.frames import filter_not_null
from cartlake.operators.joins import join_lookup
from cartlake.schemas import ORDER_DATES, SILVER_EXTRAS, key_column
from cartlake.sources.parquet import read_table
from cartlake.tables.silver import silver_products_translated

_VERSION_TIEBREAKERS = ("customer_id", "order_status", *ORDER_DATES)
_NULL_DATE_COUNT_SQL = " + ".join(f"int(isnull({date}))" for date in ORDER_DATES)


def version_rank() -> Column:
    """Return a sort key that ranks the order version with the fewest null dates first."""
    return nulls_last(_NULL_DATE_COUNT_SQL, *_VERSION_TIEBREAKERS)


def keep_current_versions(orders: DataFrame) -> DataFrame:
    """Parse all five date columns and keep each order's first row by `version_rank`."""
    dates = {date: parse_timestamp(date) for date in ORDER_DATES}
    parsed = filter_not_null(orders, "order_id").withColumns(dates)
    versions = parsed.withColumn("dates_missing", expr(_NULL_DATE_COUNT_SQL))
    current = deduplicate(
        versions, ["order_id"], ["dates_missing", *_VERSION_TIEBREAKERS]
    )
    return current.drop("dates_missing").withColumn(
        "delivery_delay_days", delivery_delay()
    )


def orders_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the most complete version of each order, dropping duplicate and stale rows."""
    return keep_current_versions(read_table(spark, source_dir, "shop_orders"))


def delivered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the orders whose current version is delivered."""
    return orders_current(spark, source_dir).filter(is_delivered())


def delivered_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the items of delivered orders, enriched with the order columns."""
    items = read_table(spark, source_dir, "order_items")
    return join_lookup(items, delivered_orders(spark, source_dir), "order_id", "inner")


def customer_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per customer ID, with the minimum non-null value of each column."""
    return _build_profiles(spark, source_dir, "customers")


def seller_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per seller ID, with the minimum non-null value of each column."""
    return _build_profiles(spark, source_dir, "sellers")


def _build_profiles(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    key = key_column(table)
    records = filter_not_null(read_table(spark, source_dir, table), key)
    return records.groupBy(key).agg(
        *(F.min(name).alias(name) for name in records.columns[1:])
    )


def product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the English `category` of each product that has one."""
    products = silver_products_translated(spark, source_dir)
    categories = products.select(
        "product_id", col("product_category_name_english").alias("category")
    )
    return filter_not_null(categories, "product_id", "category")


def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return exactly one row per unit sold, with order, buyer, seller and category columns."""
    customers = customer_profiles(spark, source_dir)
    # Join the widest lookup last to avoid shuffling its columns again.
    lookups = {
        "seller_id": seller_profiles(spark, source_dir),
        "product_id": product_categories(spark, source_dir),
        "order_id": join_lookup(
            orders_current(spark, source_dir), customers, "customer_id"
        ),
    }
    lines = read_table(spark, source_dir, "order_items")
    for join_key, lookup in lookups.items():
        lines = join_lookup(lines, lookup, join_key)
    return lines.select(SILVER_EXTRAS["order_line_facts"].names)
