"""Jobs that split a bronze table into `<table>_valid` and `<table>_quarantine` in silver."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from cartlake.plans.lake import Lake
from cartlake.quality.rules import validate_order_items, validate_orders
from cartlake.sources import files

log = logging.getLogger(__name__)


def quarantine_orders(
    spark: SparkSession, bronze_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine and return orders with a missing ID, unknown customer or invalid date."""
    lake = Lake.at(spark, root, bronze_dir=bronze_dir)
    validated_df = validate_orders(*map(lake.inputs.read, ("shop_orders", "customers")))
    return _write_valid_and_rejected(lake, "shop_orders", validated_df, "reason")


def quarantine_order_items(
    spark: SparkSession, bronze_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine and return items with an unknown order, product or seller, or an invalid date."""
    lake = Lake.at(spark, root, bronze_dir=bronze_dir)
    inputs = map(
        lake.inputs.read, ("order_items", "shop_orders", "products", "sellers")
    )
    return _write_valid_and_rejected(
        lake, "order_items", validate_order_items(*inputs), "reasons"
    )


def _write_valid_and_rejected(
    lake: Lake, table: str, validated_df: DataFrame, reason_col: str
) -> DataFrame:
    """Write both partitions in one pass. Either may be empty, so quality gates are skipped."""
    outcome = when(isnull(reason_col), "valid").otherwise("quarantine")
    output_path = lake.silver.location(f"{table}_screened")
    validated_df.withColumn("outcome", outcome).write.parquet(
        output_path, "overwrite", "outcome"
    )
    for output_table in (f"{table}_valid", f"{table}_quarantine"):
        files.touch(lake.spark, f"{lake.silver.location(output_table)}/_SUCCESS")
        log.info("%s: %d rows", output_table, lake.silver.read(output_table).count())
    return lake.silver.read(f"{table}_quarantine")
