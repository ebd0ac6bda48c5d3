"""Streaming jobs that maintain gold aggregates. Each micro-batch upserts only the changed groups.

Static tables are read from the lake's `inputs`. They are reduced and materialized once at startup
rather than per batch, and must not change between restarts. Each batch filters them and the stored
totals to its own keys before any shuffle, so cost scales with batch size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from cartlake.functions.dates import day_of
from cartlake.functions.numbers import zero_if_null
from cartlake.functions.orders import is_delivered, weighted
from cartlake.operators.frames import union_by_name, filter_not_null
from cartlake.operators.joins import build_key_filter, join_lookup
from cartlake.plans.lake import Lake
from cartlake.schemas import (
    COUNT,
    DATE,
    GOLD,
    PURCHASED_AT,
    REGION_REVENUE,
    SELLER_SATISFACTION,
    TEXT,
    TOTAL,
    columns,
)
from cartlake.sources.keyed_table import KeyedTable
from cartlake.sources.scratch import cached
from cartlake.streaming.combiners import pre_aggregate
from cartlake.streaming.runtime import materialize_static_lookup, start_foreach_batch
from cartlake.tables.entities import customer_profiles
from cartlake.tables.gold import (
    count_seller_units,
    finalize_region_revenue,
    finalize_seller_scores,
)
from cartlake.tables.silver import clean_orders, merge_duplicate_orders, weighted_orders

# Sum order scores as decimals so that retractions introduce no floating-point error.
_SCORE_TYPE = DecimalType(24, 14)
_SCORE_TOTAL_TYPE = DecimalType(38, 14)
_MONEY_TOTAL_TYPE = DecimalType(28, 2)


def get_daily_orders_table(lake: Lake) -> KeyedTable:
    """Return the table of distinct order counts per purchase day and customer state."""
    schema = columns(purchase_day=DATE, customer_state=TEXT, n_orders=COUNT)
    return lake.gold.keyed(
        "live_daily_orders", schema, ["purchase_day", "customer_state"]
    )


def region_revenue_table(lake: Lake) -> KeyedTable:
    """Return the live counterpart of the gold revenue-by-state table."""
    return lake.gold.keyed(
        f"live_{REGION_REVENUE}", GOLD[REGION_REVENUE], ["customer_state"]
    )


def seller_scores_table(lake: Lake) -> KeyedTable:
    """Return the live counterpart of the gold seller satisfaction table."""
    keys = ["seller_id", "seller_state"]
    return lake.gold.keyed(
        f"live_{SELLER_SATISFACTION}", GOLD[SELLER_SATISFACTION], keys
    )


def track_daily_orders(
    lake: Lake, orders: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep `live_daily_orders` up to date. Versions and duplicates of an order count once.

    Orders already counted are tracked in a silver table instead of streaming state. This keeps
    adaptive query execution enabled, so it can split the join when one customer causes skew.
    """
    customers = customer_profiles(lake.spark, lake.inputs.path)
    customer_states = materialize_static_lookup(
        customers.select("customer_id", "customer_state"), "customer_id"
    )
    schema = columns(order_id=TEXT, purchase_day=DATE, customer_state=TEXT)
    counted_orders = lake.silver.keyed("live_counted_orders", schema, schema.names)
    daily_orders = get_daily_orders_table(lake)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_customers = customer_states.transform(
            build_key_filter(batch_df, "customer_id")
        )
        with (
            cached(
                join_lookup(batch_df, batch_customers, "customer_id")
                .to(schema)
                .distinct()
            ) as batch_orders,
            cached(
                batch_orders.subtract(
                    counted_orders.read_matching(batch_orders, before=batch_id)
                )
            ) as new_orders,
        ):
            counted_orders.upsert(new_orders, batch_id)
            deltas = new_orders.groupBy(*daily_orders.keys).agg(
                count("*").alias("n_orders")
            )
            daily_orders.upsert(
                _accumulate_totals(daily_orders, deltas, batch_id), batch_id
            )

    dated_orders = filter_not_null(clean_orders(orders), PURCHASED_AT)
    purchases = dated_orders.select(
        "order_id", "customer_id", day_of(PURCHASED_AT).alias("purchase_day")
    )
    return start_foreach_batch(
        lake,
        "daily_orders",
        purchases,
        process_batch,
        [counted_orders, daily_orders],
        interval,
    )


def track_region_revenue(
    lake: Lake, payments: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update `region_revenue_table` as payments arrive.

    Every payment adds to revenue, but only an order's first payment increments the counts.
    """
    orders = weighted_orders(lake.spark, lake.inputs.path, "customer_state")
    delivered = merge_duplicate_orders(orders.filter(is_delivered()), "customer_state")
    delivered = materialize_static_lookup(delivered, "order_id")
    schema = columns(
        customer_state=TEXT, total=_MONEY_TOTAL_TYPE, n_rows=COUNT, n_orders=COUNT
    )
    state_totals = lake.silver.keyed("live_region_totals", schema, ["customer_state"])
    revenue = region_revenue_table(lake)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_orders = delivered.transform(build_key_filter(batch_df, "order_id"))
        deltas = (
            join_lookup(batch_df, batch_orders, "order_id", "inner")
            .groupBy("customer_state")
            .agg(
                F.sum(weighted("payment_value")).cast(_MONEY_TOTAL_TYPE).alias("total"),
                F.sum(weighted("is_new")).alias("n_rows"),
                F.sum("is_new").alias("n_orders"),
            )
        )
        with (
            cached(deltas),
            cached(_accumulate_totals(state_totals, deltas, batch_id)) as totals,
        ):
            state_totals.upsert(totals, batch_id)
            revenue.upsert(finalize_region_revenue(totals), batch_id)

    payment_values = payments.select("order_id", col("payment_value").cast(TOTAL))
    amounts = pre_aggregate(
        filter_not_null(payment_values, *payment_values.columns), summed="payment_value"
    )
    first_seen = (
        amounts.select("order_id").dropDuplicates().withColumn("is_new", lit(1))
    )
    events = union_by_name([amounts.withColumn("is_new", lit(0)), first_seen])
    return start_foreach_batch(
        lake, "region_revenue", events, process_batch, [state_totals, revenue], interval
    )


def track_seller_scores(
    lake: Lake, reviews: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update `seller_scores_table` as reviews arrive.

    An additional review changes an order's mean score, so the old mean must be retracted from its
    sellers' totals. Streaming aggregations do not support retractions, so per-order and per-seller
    totals are stored in two silver tables. Each batch reads the versions written before it, which
    makes replays idempotent.
    """
    order_totals = lake.silver.keyed(
        "live_order_score_totals",
        columns(order_id=TEXT, points=COUNT, n=COUNT),
        ["order_id"],
    )
    seller_totals = lake.silver.keyed(
        "live_seller_score_totals",
        columns(seller_id=TEXT, total=_SCORE_TOTAL_TYPE, n_rows=COUNT, n_orders=COUNT),
        ["seller_id"],
    )
    satisfaction = seller_scores_table(lake)
    weights = materialize_static_lookup(_seller_weights(lake), "order_id")
    seller_states = lake.inputs.read("sellers").select("seller_id", "seller_state")
    seller_states = materialize_static_lookup(seller_states, "seller_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        order_filter = build_key_filter(batch_df, "order_id")
        with (
            cached(
                _update_order_totals(
                    batch_df, order_totals.read(batch_id, only=order_filter)
                )
            ) as updated_orders,
            cached(
                _compute_seller_deltas(updated_orders, order_filter(weights))
            ) as deltas,
        ):
            seller_filter = build_key_filter(deltas, "seller_id")
            combined = deltas.unionByName(
                seller_totals.read(batch_id, only=seller_filter)
            )
            with cached(_sum_by_keys(combined, seller_totals.keys)) as updated_sellers:
                order_totals.upsert(updated_orders, batch_id)
                seller_totals.upsert(updated_sellers, batch_id)
                satisfaction.upsert(
                    finalize_seller_scores(
                        updated_sellers, seller_filter(seller_states)
                    ),
                    batch_id,
                )

    scores = filter_not_null(reviews, "order_id", "review_score").select(
        "order_id", "review_score"
    )
    tables = [order_totals, seller_totals, satisfaction]
    return start_foreach_batch(
        lake, "seller_scores", scores, process_batch, tables, interval
    )


def _sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(*sums)


def _accumulate_totals(
    table: KeyedTable, deltas: DataFrame, batch_id: int
) -> DataFrame:
    """Return the updated totals for the keys in `deltas`."""
    return _sum_by_keys(
        deltas.unionByName(table.read_matching(deltas, before=batch_id)), table.keys
    )


def _seller_weights(lake: Lake) -> DataFrame:
    """Compute the score weight per order and seller: units sold times the order's row count."""
    orders = merge_duplicate_orders(weighted_orders(lake.spark, lake.inputs.path))
    units = count_seller_units(lake.inputs.read("order_items"))
    weight = weighted("units").alias("weight")
    return join_lookup(units, orders, "order_id", "inner").select(
        "order_id", "seller_id", weight
    )


def _update_order_totals(scores: DataFrame, previous_totals: DataFrame) -> DataFrame:
    """Return updated totals per reviewed order, with the change in mean (`shift`) and `is_new`."""
    deltas = scores.groupBy("order_id").agg(
        F.sum("review_score").alias("added_points"), count("*").alias("added_n")
    )
    score_sum = zero_if_null("points") + col("added_points")
    n_reviews = zero_if_null("n") + col("added_n")
    old_mean = zero_if_null(col("points") / col("n")).cast(_SCORE_TYPE)
    return deltas.join(previous_totals, "order_id", "left").select(
        "order_id",
        score_sum.alias("points"),
        n_reviews.alias("n"),
        ((score_sum / n_reviews).cast(_SCORE_TYPE) - old_mean).alias("shift"),
        isnull("n").cast("int").alias("is_new"),
    )


def _compute_seller_deltas(updated_orders: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the change in each seller's totals caused by the updated orders."""
    deltas = join_lookup(weights, updated_orders, "order_id", "inner").select(
        "seller_id",
        (col("shift") * col("weight").cast("decimal(12,0)")).alias("total"),
        weighted("is_new").alias("n_rows"),
        col("is_new").alias("n_orders"),
    )
    return _sum_by_keys(deltas, ["seller_id"])
