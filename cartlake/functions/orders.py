"""Shared business rules for orders and reviews."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from cartlake.functions.dates import days_between
from cartlake.schemas import DELIVERED_AT, ESTIMATED_DELIVERY_AT


def is_delivered() -> Column:
    """Return true if the status is exactly 'delivered'. Other spellings do not count as revenue."""
    return col("order_status") == "delivered"


def is_abandoned() -> Column:
    """Return true if the order is canceled or unavailable. A null status returns false."""
    return coalesce(col("order_status").isin("canceled", "unavailable"), lit(False))


def delivery_delay() -> Column:
    """Return the days from estimated to actual delivery, negative for early deliveries."""
    return days_between(ESTIMATED_DELIVERY_AT, DELIVERED_AT)


def is_late() -> Column:
    """Return true if delivery was after the estimated date, or null if the delay is unknown."""
    return col("delivery_delay_days") > 0


def delay_band() -> Column:
    """Bucket a non-null delivery delay as early, on time, or 1-3, 4-7 or 8+ days late."""
    delay = col("delivery_delay_days")
    return (
        when(delay < 0, "early")
        .when(delay == 0, "on_time")
        .when(delay <= 3, "late_1_3")
        .when(delay <= 7, "late_4_7")
        .when(delay > 7, "late_8_plus")
    )


def weighted(measure: str) -> Column:
    """Multiply an order row's measure by `weight`, the number of silver rows it represents."""
    return col(measure) * col("weight")


def has_valid_score() -> Column:
    """Return true if the review score is between 1 and 5, inclusive."""
    return col("review_score").between(1, 5)


def is_low_score() -> Column:
    """Return true if the review score is 2 or lower, indicating a dissatisfied buyer."""
    return col("review_score") <= 2
