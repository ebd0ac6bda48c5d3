"""Approximate aggregates using mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from cartlake.functions.dates import month_of
from cartlake.functions.orders import is_delivered
from cartlake.operators.frames import union_by_name, filter_not_null
from cartlake.operators.joins import join_lookup
from cartlake.operators.sketches import heavy_hitters
from cartlake.schemas import PURCHASED_AT
from cartlake.sources.parquet import read_table
from cartlake.tables.silver import add_location, order_values, orders_clean

# 2^14 registers give HyperLogLog a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Midpoint between the guaranteed inclusion (0.2%) and exclusion (0.1%) thresholds.
_HEAVY_HITTER_SUPPORT = 0.0015


def approx_distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct buyers per state and month, per state, and overall.

    Only the monthly sketches are built from order data; coarser grains merge those sketches.
    """
    customers = filter_not_null(
        read_table(spark, source_dir, "customers"), "customer_unique_id"
    )
    buyers = customers.select(
        "customer_id", "customer_unique_id", "customer_state"
    ).distinct()
    orders = filter_not_null(orders_clean(spark, source_dir), PURCHASED_AT)
    customer_months = orders.select(
        "customer_id", month_of(PURCHASED_AT).alias("purchase_month")
    ).distinct()
    monthly_sketches = (
        join_lookup(buyers, customer_months, "customer_id", "inner")
        .groupBy("customer_state", "purchase_month")
        .agg(
            hll_sketch_agg(xxhash64("customer_unique_id"), _HLL_LOG_REGISTERS).alias(
                "sketch"
            )
        )
    )
    grain = (
        when(grouping("customer_state") == 1, "total")
        .when(grouping("purchase_month") == 1, "state")
        .otherwise("month")
    )
    n_buyers = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        monthly_sketches.rollup("customer_state", "purchase_month")
        .agg(grain.alias("grain"), n_buyers.alias("n_buyers"))
        .select("grain", "customer_state", "purchase_month", "n_buyers")
    )


def approx_order_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate order value and delay percentiles per state, to show the tails that means hide."""
    metrics = ["payment_value", "delivery_delay_days"]
    customers = read_table(spark, source_dir, "customers")
    orders = add_location(
        orders_clean(spark, source_dir).filter(is_delivered()), customers
    )
    metric_values = (
        join_lookup(orders, order_values(spark, source_dir), "order_id")
        .select("customer_state", *(col(metric).cast("double") for metric in metrics))
        .unpivot("customer_state", metrics, "metric", "value")
    )
    estimates = percentile_approx(
        "value", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    percentile_columns = [
        estimates[i].alias(name) for i, name in enumerate(_PERCENTILES)
    ]
    return (
        filter_not_null(metric_values, "value")
        .groupBy("customer_state", "metric")
        .agg(count("*").alias("n"), *percentile_columns)
    )


def approx_heavy_sellers_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find heavy-hitter sellers and products by unit count, without shuffling the data.

    The result includes every id with at least 0.2% of all units and none with less than 0.1%.
    """
    items = read_table(spark, source_dir, "order_items")
    return union_by_name(
        heavy_hitters(items, f"{kind}_id", _HEAVY_HITTER_SUPPORT).select(
            lit(kind).alias("kind"), "*"
        )
        for kind in ("seller", "product")
    ).toDF("kind", "id", "n_units")
