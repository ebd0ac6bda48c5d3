"""Streaming jobs that alert customer service to orders that need attention."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
)
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.dates import day_of, seconds_between
from cartlake.functions.orders import (
    has_valid_score,
    is_abandoned,
    is_delivered,
    is_late,
    is_low_score,
)
from cartlake.operators.frames import union_by_name, filter_not_null
from cartlake.plans.lake import Lake
from cartlake.schemas import (
    DATE,
    DELIVERED_AT,
    LIVE,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    TEXT,
    columns,
)
from cartlake.sources.keyed_table import KeyedTable
from cartlake.streaming.combiners import deduplicate_stream
from cartlake.streaming.ingest import parse_reviews
from cartlake.streaming.runtime import start_append_stream, start_foreach_batch
from cartlake.tables.silver import clean_orders

COMPLAINT_WINDOW_DAYS = 60
# Salts are stored in the join state, so changing this value requires a new checkpoint.
_N_SALTS = 16
_WATCH_LIST_SCHEMA = columns(order_id=TEXT, promised_day=DATE)


def alert_on_late_complaints(
    lake: Lake, orders: DataFrame, reviews: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append low review scores for late orders to gold `live_late_complaints`.

    Only reviews answered within 60 days of purchase count. Either side may arrive first. Both
    streams are filtered and deduplicated before the join, so its state holds only late orders and
    low scores. To handle skew, reviews are salted and each order is replicated across all salts.
    """
    late_orders = filter_not_null(clean_orders(orders), PURCHASED_AT).filter(is_late())
    late_orders = deduplicate_stream(
        late_orders.select("order_id", PURCHASED_AT, "delivery_delay_days")
    )
    answered_reviews = filter_not_null(
        parse_reviews(reviews), "order_id", "answered_at"
    )
    low_scores = deduplicate_stream(
        answered_reviews.filter(has_valid_score() & is_low_score())
    )

    salted_orders = late_orders.withColumn("salt", explode(lit(list(range(_N_SALTS)))))
    salted_reviews = low_scores.withColumn(
        "salt", pmod(F.hash(*low_scores.columns), _N_SALTS)
    )
    seconds_to_review = seconds_between(PURCHASED_AT, "answered_at")
    alerts = (
        salted_orders.join(salted_reviews, ["order_id", "salt"])
        .filter(seconds_to_review.between(0, COMPLAINT_WINDOW_DAYS * 86_400))
        .select(LIVE["live_late_complaints"].names)
        .dropDuplicates()
    )
    return start_append_stream(
        lake, lake.gold, "live_late_complaints", alerts, interval
    )


def overdue_orders(lake: Lake) -> DataFrame:
    """Return the open orders that are past their `promised_day`, with `days_overdue`."""
    watch_list = _get_watch_list_table(lake).read()
    days_overdue = datediff(lit(_get_as_of_date(watch_list)).cast(DATE), "promised_day")
    return filter_not_null(watch_list, "order_id").withColumn(
        "days_overdue", days_overdue
    )


def _get_watch_list_table(lake: Lake) -> KeyedTable:
    """Return the table of overdue orders.

    The row with a null `order_id` stores the as-of date, so advancing it rewrites no other rows.
    """
    return lake.gold.keyed("live_overdue_orders", _WATCH_LIST_SCHEMA, ["order_id"])


def _get_as_of_date(watch_list: DataFrame) -> date | None:
    row = watch_list.filter(isnull("order_id")).first()
    return row and row.promised_day


def watch_overdue_orders(
    lake: Lake, orders: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep `overdue_orders` up to date, using the latest purchase date seen as the as-of date.

    Any row that marks an order as delivered or abandoned closes it permanently, so a stale version
    cannot reopen it. Orders can become overdue without receiving new rows, so open orders are
    persisted in a table. When the as-of date advances, newly overdue ones go on the watch list.
    """
    open_orders = lake.silver.keyed(
        "live_open_orders", _WATCH_LIST_SCHEMA, ["order_id"]
    )
    watch_list = _get_watch_list_table(lake)
    is_closed = (
        isnotnull(DELIVERED_AT) | is_abandoned() | is_delivered().eqNullSafe(True)
    )
    # The rollup's grand total row (null `order_id`) provides the as-of date.
    order_updates = (
        clean_orders(orders)
        .rollup("order_id")
        .agg(
            bool_or(is_closed).alias("is_closed"),
            F.max(day_of(ESTIMATED_DELIVERY_AT)).alias("promised_day"),
            F.max(day_of(PURCHASED_AT)).alias("clock"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_orders = filter_not_null(batch_df, "order_id")
        open_orders.upsert(changed_orders, batch_id, remove=col("is_closed"))
        as_of_df = batch_df.filter(isnull("order_id")).select(
            col("clock").alias("promised_day")
        )
        if not (as_of_date := as_of_df.agg(F.max("promised_day")).first()[0]):
            return
        updates = [changed_orders, as_of_df]
        promised_day = col("promised_day")
        if as_of_date != (
            previous_date := _get_as_of_date(watch_list.read(before=batch_id))
        ):
            overdue = open_orders.read().filter(promised_day < as_of_date)
            overdue = (
                overdue.filter(promised_day >= previous_date)
                if previous_date
                else overdue
            )
            updates.append(overdue.join(changed_orders, "order_id", "left_anti"))
        not_overdue = col("is_closed") | ~(promised_day < as_of_date).eqNullSafe(True)
        watch_list.upsert(
            union_by_name(updates), batch_id, remove=isnotnull("order_id") & not_overdue
        )

    tables = [open_orders, watch_list]
    return start_foreach_batch(
        lake, "overdue_orders", order_updates, process_batch, tables, interval
    )
