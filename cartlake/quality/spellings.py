"""Variant spellings of statuses and cities, which exact comparisons treat as different values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    min_by,
    nullif,
    struct,
    trim,
)

from cartlake.functions.text import fold_name
from cartlake.operators.frames import filter_not_null
from cartlake.operators.joins import join_lookup
from cartlake.sources.parquet import read_table


def order_status_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the spellings of each trimmed, lowercased status and the rows an exact match misses."""
    orders = read_table(spark, source_dir, "shop_orders")
    raw_status = col("order_status")
    return (
        orders.withColumn("status", nullif(lower(trim(raw_status)), lit("")))
        .groupBy("status")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("order_id").alias("n_orders"),
            count_distinct(raw_status).alias("n_spellings"),
            count_if(
                raw_status.isNotNull() & ~raw_status.eqNullSafe(col("status"))
            ).alias("n_rows_changed"),
        )
    )


def city_name_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each spelling of a customer city to its most common variant in the same state.

    Spellings are grouped when they differ only in case, accents or extra whitespace.
    """
    customers = read_table(spark, source_dir, "customers")
    spellings = (
        filter_not_null(customers, "customer_state", "customer_city")
        .groupBy("customer_state", "customer_city")
        .agg(count("*").alias("n_rows"))
        .withColumn("city_key", fold_name("customer_city"))
    )
    join_keys = ["customer_state", "city_key"]
    most_common = min_by("customer_city", struct(-col("n_rows"), "customer_city"))
    return join_lookup(
        spellings,
        spellings.groupBy(join_keys).agg(most_common.alias("canonical_city")),
        join_keys,
    )
