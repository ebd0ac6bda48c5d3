"""Batch upserts of new and changed rows into the current orders table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cartlake.errors import StaleBatchError
from cartlake.plans.lake import Lake
from cartlake.schemas import INT, ORDER_DATES, TEXT, TIMESTAMP, columns
from cartlake.sources.keyed_table import KeyedTable
from cartlake.tables.entities import keep_current_versions, version_rank

_SCHEMA = columns(
    order_id=TEXT,
    customer_id=TEXT,
    order_status=TEXT,
    **dict.fromkeys(ORDER_DATES, TIMESTAMP),
    delivery_delay_days=INT,
    inserted_in=INT,
    changed_in=INT,
)


def get_current_orders_table(lake: Lake) -> KeyedTable:
    """Return the silver table of current orders, with each row's insert and last update batch."""
    return lake.silver.keyed("orders_current", _SCHEMA, ["order_id"])


def merge_orders(lake: Lake, orders: DataFrame, batch_id: int) -> None:
    """Upsert raw order rows as `batch_id`, which must exceed the last committed batch ID.

    An existing order is updated only by a strictly newer version, so late-arriving or replayed
    older versions are ignored. Only inserted and updated orders are written.
    """
    table = get_current_orders_table(lake)
    if (last_batch_id := table.last_batch()) is not None and batch_id <= last_batch_id:
        raise StaleBatchError(
            f"{table.path} has taken batch {last_batch_id}; use a higher number"
        )
    existing_df = table.read_matching(orders, before=batch_id).select(
        "order_id", "inserted_in", version_rank().alias("stored_rank")
    )
    upserts = (
        keep_current_versions(orders)
        .join(existing_df, "order_id", "left")
        .filter(col("stored_rank").isNull() | (version_rank() < col("stored_rank")))
        .withColumn("inserted_in", coalesce("inserted_in", lit(batch_id)))
        .withColumn("changed_in", lit(batch_id))
    )
    table.upsert(upserts, batch_id)
