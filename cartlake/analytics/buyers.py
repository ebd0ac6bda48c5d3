"""Buyer value and retention reports. `customer_unique_id` identifies a buyer across orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_if,
    datediff,
    first,
    lit,
    months_between,
)

from cartlake.functions.dates import day_of, days_between, month_of
from cartlake.functions.numbers import fraction_where, sum_money
from cartlake.functions.orders import delay_band
from cartlake.operators.dedup import deduplicate
from cartlake.operators.frames import filter_not_null
from cartlake.operators.joins import join_lookup
from cartlake.operators.quantiles import compute_order_statistics
from cartlake.schemas import BUYER_ID, DELIVERED_AT, PURCHASED_AT, TOTAL
from cartlake.sources.scratch import materialize
from cartlake.tables.entities import customer_profiles, delivered_orders
from cartlake.tables.silver import order_values

N_SCORE_BUCKETS = 5


def _join_buyers(spark: SparkSession, source_dir: str, orders: DataFrame) -> DataFrame:
    buyers = filter_not_null(customer_profiles(spark, source_dir), BUYER_ID)
    return join_lookup(
        filter_not_null(orders, PURCHASED_AT), buyers, "customer_id", "inner"
    )


def buyer_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute `recency_days`, `n_orders` and `spend` per buyer from delivered orders.

    Recency is relative to the latest purchase across all buyers, not the current date.
    """
    order_totals = order_values(spark, source_dir)
    orders = delivered_orders(spark, source_dir).join(order_totals, "order_id", "left")
    buyers = materialize(
        _join_buyers(spark, source_dir, orders)
        .groupBy(BUYER_ID)
        .agg(
            F.max(day_of(PURCHASED_AT)).alias("last_day"),
            count("*").alias("n_orders"),
            sum_money("payment_value").alias("spend"),
        )
    )
    as_of_date = lit(buyers.agg(F.max("last_day")).first()[0]).cast("date")
    recency = datediff(as_of_date, "last_day").alias("recency_days")
    return buyers.select(BUYER_ID, recency, "n_orders", "spend")


def buyer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value (RFM) from 1 (worst) to 5.

    A score increases by 1 for each full 20% of buyers that rank strictly lower, so ties get the
    same score. This needs only four exact quintile cutoffs per metric and avoids a global sort.
    """
    buyers = buyer_activity(spark, source_dir)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("n_orders"),
        "m_score": col("spend"),
    }
    metric_values = buyers.select(
        [value.cast(TOTAL).alias(score) for score, value in metrics.items()]
    )
    quintile_ranks = {
        f"cut_{k}": ceil(col("n") * k / N_SCORE_BUCKETS) - 1
        for k in range(1, N_SCORE_BUCKETS)
    }
    quintiles = compute_order_statistics(
        metric_values.unpivot([], list(metrics), "score", "merit"),
        ["score"],
        "merit",
        quintile_ranks,
    )
    cutoffs = {
        row.score: [row[name] for name in quintile_ranks] for row in quintiles.collect()
    }
    score_columns = {
        score: sum(
            ((value > cutoff).cast("int") for cutoff in cutoffs.get(score, [])), lit(1)
        )
        for score, value in metrics.items()
    }
    return buyers.withColumns(score_columns)


def buyer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month.

    Each buyer's window partition has one row per active month, regardless of order count.
    """
    month = col("month")
    buyer_months = (
        _join_buyers(spark, source_dir, delivered_orders(spark, source_dir))
        .select(BUYER_ID, month_of(PURCHASED_AT).alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min(month).over(Window.partitionBy(BUYER_ID)))
    )
    months_since = (
        months_between(month, "cohort_month").cast("int").alias("months_since")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        buyer_months.groupBy("cohort_month", months_since)
        .agg(count("*").alias("n_buyers"))
        .withColumn("cohort_size", first("n_buyers").over(cohort_window))
        .withColumn("retention", col("n_buyers") / col("cohort_size"))
    )


def repurchase_by_first_delivery(
    spark: SparkSession, source_dir: str, within_days: int = 90
) -> DataFrame:
    """Compute the repurchase rate by the delay band of each buyer's first delivered order.

    A repurchase is another order placed 1 to `within_days` days after that delivery. Buyers whose
    observation period is incomplete as of the latest recorded purchase are excluded, so recent
    buyers are not counted as churned.
    """
    orders = materialize(
        _join_buyers(spark, source_dir, delivered_orders(spark, source_dir)).select(
            BUYER_ID,
            PURCHASED_AT,
            "order_id",
            DELIVERED_AT,
            delay_band().alias("delay_band"),
        )
    )
    latest_purchase_at = orders.agg(F.max(PURCHASED_AT)).scalar()
    first_orders = materialize(
        filter_not_null(
            deduplicate(orders, [BUYER_ID], [PURCHASED_AT, "order_id"]), "delay_band"
        )
        .filter(days_between(DELIVERED_AT, latest_purchase_at) >= within_days)
        .select(
            BUYER_ID,
            "delay_band",
            DELIVERED_AT,
            col("order_id").alias("first_order_id"),
        )
    )
    in_period = days_between(DELIVERED_AT, PURCHASED_AT).between(1, within_days)
    return (
        join_lookup(
            orders.select(BUYER_ID, PURCHASED_AT, "order_id"),
            first_orders,
            BUYER_ID,
            "inner",
        )
        .groupBy(BUYER_ID, "delay_band")
        .agg(
            bool_or(in_period & (col("order_id") != col("first_order_id"))).alias(
                "came_back"
            )
        )
        .groupBy("delay_band")
        .agg(
            count("*").alias("n_buyers"),
            count_if("came_back").alias("n_came_back"),
            fraction_where(col("came_back")).alias("repurchase_rate"),
        )
    )
