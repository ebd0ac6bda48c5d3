"""Seller performance reports: reliability, market share and review scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    day,
    desc,
    lag,
    lit,
    months_between,
    unix_date,
    when,
)

from cartlake.functions.dates import day_of, month_of, parse_timestamp
from cartlake.functions.numbers import sum_money, safe_divide
from cartlake.functions.orders import has_valid_score, is_delivered, is_late
from cartlake.operators.frames import date_spine, filter_not_null
from cartlake.operators.iteration import iterate
from cartlake.operators.joins import join_lookup, salted_join
from cartlake.operators.ranking import rank_rows
from cartlake.schemas import SHIPPED_AT, PURCHASED_AT
from cartlake.sources.parquet import read_table
from cartlake.sources.scratch import materialize, scratch_table
from cartlake.tables.entities import delivered_items, orders_current
from cartlake.tables.silver import order_scores

TRAILING_DAYS = 90


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute delivered revenue, orders, cancellations, delays and mean review score per seller.

    Except for revenue, each order counts once per seller regardless of unit count. A carrier
    handover is late if it misses the earliest shipping deadline among that seller's units.
    """
    seller_orders = (
        filter_not_null(read_table(spark, source_dir, "order_items"), "seller_id")
        .groupBy("order_id", "seller_id")
        .agg(
            F.sum("price").alias("price"),
            F.min(parse_timestamp("shipping_limit_date")).alias("deadline"),
        )
    )
    scores = order_scores(spark, source_dir)
    orders = orders_current(spark, source_dir).join(scores, "order_id", "left")
    return (
        join_lookup(seller_orders, orders, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            sum_money(when(is_delivered(), col("price"))).alias("revenue"),
            count("*").alias("n_orders"),
            count_if(col("order_status") == "canceled").alias("n_canceled"),
            count_if(col(SHIPPED_AT) > col("deadline")).alias("n_late_handover"),
            count_if(is_late()).alias("n_late_delivery"),
            avg("review_score").alias("mean_score"),
        )
    )


def seller_revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank sellers by delivered revenue and compute the cumulative revenue share at each rank."""
    revenues = (
        filter_not_null(delivered_items(spark, source_dir), "seller_id")
        .filter(col("price") > 0)
        .groupBy("seller_id")
        .agg(sum_money("price").alias("revenue"))
    )
    ranked = rank_rows(
        revenues, [desc("revenue"), asc("seller_id")], accumulate="revenue"
    )
    cumulative_share = safe_divide(col("running_total"), col("grand_total"))
    return ranked.select(
        "seller_id", "revenue", "rank_no", cumulative_share.alias("cumulative_share")
    )


def seller_activity_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count monthly active sellers, split into new, retained and reactivated.

    `n_lapsed` counts sellers with a sale in the previous month but none in the current one. Orders
    of any status are included, and the series ends at the month of the last sale. Each window
    partition has one row per month.
    """
    month = col("purchase_month")
    orders = filter_not_null(orders_current(spark, source_dir), PURCHASED_AT)
    items = filter_not_null(read_table(spark, source_dir, "order_items"), "seller_id")
    previous_active_month = lag(month).over(
        Window.partitionBy("seller_id").orderBy(month)
    )
    months_since_last = col("months_since_last")
    monthly_activity = materialize(
        join_lookup(items, orders, "order_id", "inner")
        .select("seller_id", month_of(PURCHASED_AT).alias("purchase_month"))
        .distinct()
        .withColumn("months_since_last", months_between(month, previous_active_month))
        .groupBy(month)
        .agg(
            count("*").alias("n_active"),
            count_if(months_since_last.isNull()).alias("n_new"),
            count_if(months_since_last == 1).alias("n_retained"),
            count_if(months_since_last > 1).alias("n_returned"),
        )
    )
    months = date_spine(monthly_activity, "purchase_month").filter(day(month) == 1)
    previous_n_active = lag("n_active", default=0).over(Window.orderBy(month))
    series = months.join(monthly_activity, "purchase_month", "left").fillna(0)
    return series.withColumn("n_lapsed", previous_n_active - col("n_retained"))


def seller_trailing_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each seller's trailing 90-day mean score for every day it received a review.

    The window runs over daily aggregates, so even the largest seller has at most one row per day.
    """
    reviews = read_table(spark, source_dir, "order_reviews").filter(has_valid_score())
    order_review_totals = reviews.groupBy(
        "order_id",
        day_of(parse_timestamp("review_answer_timestamp")).alias("answer_day"),
    ).agg(count("*").alias("n_reviews"), F.sum("review_score").alias("points"))
    items = filter_not_null(read_table(spark, source_dir, "order_items"), "seller_id")
    seller_orders = items.select("order_id", "seller_id").distinct()
    daily_totals = (
        salted_join(
            seller_orders,
            filter_not_null(order_review_totals, "answer_day"),
            "order_id",
        )
        .groupBy("seller_id", "answer_day")
        .agg(F.sum("n_reviews").alias("n_reviews"), F.sum("points").alias("points"))
    )
    seller_window = Window.partitionBy("seller_id").orderBy(unix_date("answer_day"))
    trailing_window = seller_window.rangeBetween(1 - TRAILING_DAYS, 0)
    n_trailing_reviews = F.sum("n_reviews").over(trailing_window)
    return daily_totals.select(
        "seller_id",
        "answer_day",
        "n_reviews",
        n_trailing_reviews.alias("n_reviews_90d"),
        (F.sum("points").over(trailing_window) / n_trailing_reviews).alias(
            "mean_score_90d"
        ),
    )


def seller_adjusted_score(
    spark: SparkSession, source_dir: str, iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Compute seller review scores adjusted for product mix.

    An order's score is modeled as the global mean plus a product effect plus a seller effect,
    fitted by alternating least squares. `damping` is a pseudo-count of average reviews, which
    shrinks sellers and products with few reviews towards the mean.
    """
    keys = ("order_id", "seller_id", "product_id")
    distinct_items = (
        filter_not_null(read_table(spark, source_dir, "order_items"), *keys)
        .select(*keys)
        .distinct()
    )
    score_totals = scratch_table(
        join_lookup(
            distinct_items, order_scores(spark, source_dir), "order_id", "inner"
        )
        .groupBy("seller_id", "product_id")
        .agg(count("*").alias("n"), F.sum("review_score").alias("points"))
    )
    global_mean = score_totals.agg(F.sum("points") / F.sum("n")).first()[0] or 0.0
    residual = col("points") - col("n") * (global_mean + col("effect"))
    effect = (F.sum(residual) / (F.sum("n") + damping)).alias("effect")

    def refit_effects(seller_effects: DataFrame) -> DataFrame:
        product_effects = (
            join_lookup(score_totals, seller_effects, "seller_id", "inner")
            .groupBy("product_id")
            .agg(effect)
        )
        return (
            join_lookup(score_totals, product_effects, "product_id", "inner")
            .groupBy("seller_id")
            .agg(effect)
        )

    raw_scores = score_totals.groupBy("seller_id").agg(
        F.sum("n").alias("n_observations"),
        (F.sum("points") / F.sum("n")).alias("raw_score"),
    )
    fitted_effects = iterate(
        refit_effects,
        raw_scores.select("seller_id", lit(0.0).alias("effect")),
        iterations,
    )
    adjusted_score = (global_mean + col("effect")).alias("adjusted_score")
    return raw_scores.join(fitted_effects, "seller_id").select(
        *raw_scores.columns, adjusted_score
    )
