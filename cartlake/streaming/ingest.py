"""Streaming ingestion into the bronze and silver layers."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.dates import parse_timestamp
from cartlake.operators.frames import filter_not_null
from cartlake.plans.lake import Lake
from cartlake.streaming.combiners import deduplicate_stream
from cartlake.streaming.runtime import start_append_stream


def append_order_items(
    lake: Lake, items: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each incoming item row, unchanged and exactly once, to bronze `live_order_items`."""
    return start_append_stream(lake, lake.bronze, "live_order_items", items, interval)


def append_new_reviews(
    lake: Lake, reviews: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append reviews to silver `live_reviews`, dropping duplicates however late they arrive."""
    valid_reviews = filter_not_null(parse_reviews(reviews), "review_id", "order_id")
    return start_append_stream(
        lake, lake.silver, "live_reviews", deduplicate_stream(valid_reviews), interval
    )


def parse_reviews(reviews: DataFrame) -> DataFrame:
    """Select the four columns that identify a review, parsing its answer timestamp."""
    answered_at = parse_timestamp("review_answer_timestamp").alias("answered_at")
    return reviews.select("review_id", "order_id", "review_score", answered_at)
