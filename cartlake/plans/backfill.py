"""Silver orders partitioned by purchase month, so each month can be backfilled independently."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructField, StructType

from cartlake.functions.dates import month_of, parse_timestamp
from cartlake.operators.joins import join_lookup
from cartlake.plans.lake import Lake
from cartlake.schemas import DATE, PURCHASED_AT, SILVER, TOTAL
from cartlake.sources.scratch import materialize
from cartlake.tables.silver import enrich_orders

_TABLE = "orders_enriched_by_month"
_PARTITION_COLUMN = "purchase_month"


def write_all_months(
    lake: Lake,
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> None:
    """Write the full table, partitioned by month. Undated orders go to the null partition.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    enriched_df = enrich_orders(orders, customers, payments, reviews)
    partitioned_df = enriched_df.withColumn(
        _PARTITION_COLUMN, month_of(PURCHASED_AT)
    ).hint("rebalance", _PARTITION_COLUMN)
    partitioned_df.write.parquet(
        lake.silver.location(_TABLE), mode="overwrite", partitionBy=_PARTITION_COLUMN
    )


def rebuild_month(
    lake: Lake,
    month: date,
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> None:
    """Overwrite only the partition for `month`, which can be any date in that month.

    The other inputs are first filtered to that month's orders, so the rest of the history is
    scanned but never aggregated. Writing directly to the partition path also clears a month that
    no longer has any orders, which a dynamic partition overwrite would leave stale.
    """
    month_start = month.replace(day=1)
    month_orders = materialize(
        orders.filter(month_of(parse_timestamp(PURCHASED_AT)) == month_start)
    )

    def filter_to_month(df: DataFrame, join_key: str) -> DataFrame:
        return join_lookup(
            df, month_orders.select(join_key).distinct(), join_key, "left_semi"
        )

    enriched_df = enrich_orders(
        month_orders,
        filter_to_month(customers, "customer_id"),
        filter_to_month(payments, "order_id"),
        filter_to_month(reviews, "order_id"),
    )
    partition_path = (
        f"{lake.silver.location(_TABLE)}/{_PARTITION_COLUMN}={month_start.isoformat()}"
    )
    enriched_df.write.parquet(partition_path, mode="overwrite")


def read_months(lake: Lake) -> DataFrame:
    """Read the table with its `purchase_month` column, which supports partition pruning."""
    schema = StructType(
        [*SILVER["orders_enriched"], StructField(_PARTITION_COLUMN, DATE)]
    )
    return lake.spark.read.schema(schema).parquet(lake.silver.location(_TABLE))


def monthly_totals(lake: Lake) -> DataFrame:
    """Return monthly row counts, reviewed row counts and payment totals to verify a backfill."""
    return (
        read_months(lake)
        .groupBy(_PARTITION_COLUMN)
        .agg(
            count("*").alias("n_rows"),
            count("review_score").alias("n_reviewed"),
            F.sum("payment_value").cast(TOTAL).alias("payment_total"),
        )
    )
