"""Buyer shipping address history as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc, col, desc, lag, lead, row_number

from cartlake.functions.dates import day_of
from cartlake.operators.dedup import deduplicate
from cartlake.operators.frames import filter_not_null
from cartlake.operators.joins import join_lookup
from cartlake.operators.ranking import top_n_rows_per_group
from cartlake.schemas import BUYER_ID, PURCHASED_AT
from cartlake.sources.parquet import read_table
from cartlake.tables.entities import orders_current

_ZIP = "customer_zip_code_prefix"
_ADDRESS = (_ZIP, "customer_city", "customer_state")


def buyer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per buyer and address version, from `valid_from` to `valid_to` (exclusive).

    The current version has a null `valid_to`. Each day's latest order determines its address, so
    the window has one row per day even for high-volume buyers. City spellings are inconsistent, so
    only a change of zip prefix starts a new version.
    """
    records = filter_not_null(
        read_table(spark, source_dir, "customers"), "customer_id", BUYER_ID, _ZIP
    )
    customers = deduplicate(records, ["customer_id"], [BUYER_ID, *_ADDRESS])
    orders = filter_not_null(orders_current(spark, source_dir), PURCHASED_AT)
    order_addresses = join_lookup(orders, customers, "customer_id", "inner")
    daily_addresses = top_n_rows_per_group(
        order_addresses.withColumn("valid_from", day_of(PURCHASED_AT)),
        [BUYER_ID, "valid_from"],
        [desc(PURCHASED_AT), asc("order_id")],
        n=1,
    )
    buyer_window = Window.partitionBy(BUYER_ID).orderBy("valid_from")
    return (
        daily_addresses.withColumn(
            "stays", lag(_ZIP).over(buyer_window).eqNullSafe(col(_ZIP))
        )
        .filter("NOT stays")
        .select(
            BUYER_ID,
            row_number().over(buyer_window).alias("version_no"),
            *_ADDRESS,
            "valid_from",
            lead("valid_from").over(buyer_window).alias("valid_to"),
        )
    )
