"""Reports on delivery times, order backlog and the effect of delays on review scores."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    greatest,
    inline,
    isnotnull,
    lit,
    product,
    struct,
    when,
)

from cartlake.functions.dates import day_of, month_of, seconds_between
from cartlake.functions.numbers import fraction_where, sum_money, zero_if_null
from cartlake.functions.orders import (
    delay_band,
    is_abandoned,
    is_delivered,
    is_late,
    is_low_score,
)
from cartlake.operators.frames import date_spine, filter_not_null
from cartlake.operators.joins import join_lookup
from cartlake.operators.quantiles import exact_percentiles
from cartlake.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    SHIPPED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from cartlake.sources.parquet import read_table
from cartlake.sources.scratch import materialize
from cartlake.tables.entities import (
    customer_profiles,
    delivered_orders,
    orders_current,
    seller_profiles,
)
from cartlake.tables.silver import order_scores

STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handling": (APPROVED_AT, SHIPPED_AT),
    "transit": (SHIPPED_AT, DELIVERED_AT),
}


def _read_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = customer_profiles(spark, source_dir)
    return join_lookup(delivered_orders(spark, source_dir), customers, "customer_id")


def delivery_stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute mean, median and p90 hours for approval, handling and transit, per state.

    Percentiles are exact. Stages with a missing timestamp or a negative duration are excluded.
    """
    stages = [
        struct(lit(stage).alias("stage"), seconds_between(start, end).alias("seconds"))
        for stage, (start, end) in STAGES.items()
    ]
    durations = (
        _read_deliveries(spark, source_dir)
        .select("customer_state", inline(array(stages)))
        .filter(col("seconds") >= 0)
    )
    keys = ["customer_state", "stage"]
    hour_columns = [
        (col(name) / 3600).alias(f"{name}_hours") for name in ("mean", "p50", "p90")
    ]
    return exact_percentiles(
        durations, keys, "seconds", {"p50": 0.5, "p90": 0.9}
    ).select(*keys, col("n").alias("n_orders"), *hour_columns)


def delivery_time_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the share of orders delivered within `days` of purchase, per state (Kaplan-Meier).

    Averaging only delivered orders underestimates delivery time while the slowest are still open.
    Open orders are therefore right-censored: they stay in the risk set (`n_waiting`) through the
    latest recorded purchase or delivery. Abandoned orders and delivered orders with an unknown or
    negative duration are excluded.
    """
    orders = filter_not_null(orders_current(spark, source_dir), PURCHASED_AT).filter(
        ~is_abandoned()
    )
    purchase_date = day_of(PURCHASED_AT)
    delivery_date = day_of(DELIVERED_AT)
    is_valid = coalesce(delivery_date >= purchase_date, ~is_delivered(), lit(True))
    order_counts = materialize(
        join_lookup(
            orders.filter(is_valid), customer_profiles(spark, source_dir), "customer_id"
        )
        .groupBy(
            "customer_state",
            purchase_date.alias("bought"),
            delivery_date.alias("arrived"),
        )
        .agg(count("*").alias("n_ended"), count(DELIVERED_AT).alias("n_delivered"))
    )
    as_of_date = order_counts.agg(F.max(greatest("bought", "arrived"))).scalar()
    state_window = Window.partitionBy("customer_state")
    survival_factor = 1 - col("n_delivered") / col("n_waiting")
    return (
        order_counts.withColumn(
            "days", datediff(coalesce("arrived", as_of_date), "bought")
        )
        .groupBy("customer_state", "days")
        .agg(*(F.sum(name).alias(name) for name in ("n_ended", "n_delivered")))
        .withColumn(
            "n_waiting", F.sum("n_ended").over(state_window.orderBy(desc("days")))
        )
        .withColumn(
            "delivered_share",
            1 - product(survival_factor).over(state_window.orderBy("days")),
        )
        .filter("n_delivered > 0")
        .drop("n_ended")
    )


def order_funnel_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the orders that were approved, shipped, delivered and reviewed, per purchase month.

    A timestamp for a later stage implies all earlier stages, so counts never increase down the
    funnel.
    """
    orders = filter_not_null(orders_current(spark, source_dir), PURCHASED_AT)
    return (
        orders.join(order_scores(spark, source_dir), "order_id", "left")
        .groupBy(month_of(PURCHASED_AT).alias("purchase_month"))
        .agg(
            count("*").alias("n_orders"),
            count(coalesce(APPROVED_AT, SHIPPED_AT, DELIVERED_AT)).alias("n_approved"),
            count(coalesce(SHIPPED_AT, DELIVERED_AT)).alias("n_handed_over"),
            count(DELIVERED_AT).alias("n_delivered"),
            count_if(isnotnull(DELIVERED_AT) & isnotnull("review_score")).alias(
                "n_reviewed"
            ),
            count_if(is_abandoned()).alias("n_abandoned"),
        )
    )


def review_score_by_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mean review score and share of low scores per delivery delay band."""
    return (
        filter_not_null(delivered_orders(spark, source_dir), "delivery_delay_days")
        .join(order_scores(spark, source_dir), "order_id", "left")
        .groupBy(delay_band().alias("delay_band"))
        .agg(
            count("*").alias("n_orders"),
            count("review_score").alias("n_reviewed"),
            avg("review_score").alias("mean_score"),
            fraction_where(is_low_score()).alias("low_share"),
        )
    )


def open_orders_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count open (purchased but undelivered) and overdue orders for each day.

    To avoid exploding orders into one row per day, each order emits +1 when it enters a backlog
    and -1 when it leaves. A running sum over the date spine gives the backlog size.
    """
    orders = filter_not_null(orders_current(spark, source_dir), PURCHASED_AT).filter(
        ~is_abandoned()
    )
    purchase_date = day_of(PURCHASED_AT)
    delivery_date = day_of(DELIVERED_AT)
    overdue_date = when(
        isnotnull(ESTIMATED_DELIVERY_AT),
        greatest(purchase_date, date_add(day_of(ESTIMATED_DELIVERY_AT), 1)),
    )

    def build_deltas(backlog: str, start: Column) -> list[Column]:
        enters_backlog = start.isNotNull() & (
            delivery_date.isNull() | (start < delivery_date)
        )
        return [
            _counter_delta(when(enters_backlog, start), backlog, 1),
            _counter_delta(when(enters_backlog, delivery_date), backlog, -1),
        ]

    deltas = array(
        _counter_delta(purchase_date, "n_bought", 1),
        *build_deltas("n_open", purchase_date),
        *build_deltas("n_overdue", overdue_date),
    )
    daily_deltas = materialize(
        filter_not_null(orders.select(inline(deltas)), "calendar_day")
        .groupBy("calendar_day")
        .pivot("counter", ["n_bought", "n_open", "n_overdue"])
        .sum("change")
    )
    days = date_spine(filter_not_null(daily_deltas, "n_bought"), "calendar_day")
    running_window = Window.orderBy("calendar_day")
    backlog_sizes = [
        zero_if_null(F.sum(name).over(running_window)).alias(name)
        for name in ("n_open", "n_overdue")
    ]
    return days.join(daily_deltas, "calendar_day", "left").select(
        "calendar_day", *backlog_sizes
    )


def _counter_delta(day: Column, counter: str, delta: int) -> Column:
    return struct(
        day.alias("calendar_day"),
        lit(counter).alias("counter"),
        lit(delta).alias("change"),
    )


def shipping_lanes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate volume, revenue, freight and late-order share by seller and customer state."""
    items = read_table(spark, source_dir, "order_items")
    items_with_sellers = join_lookup(
        items, seller_profiles(spark, source_dir), "seller_id"
    )
    shipments = items_with_sellers.groupBy("order_id", "seller_state").agg(
        count("*").alias("n_units"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )
    return (
        join_lookup(shipments, _read_deliveries(spark, source_dir), "order_id", "inner")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum("n_units").alias("n_units"),
            count("*").alias("n_orders"),
            sum_money("revenue").alias("revenue"),
            sum_money("freight").alias("freight"),
            fraction_where(is_late()).alias("late_share"),
        )
    )
