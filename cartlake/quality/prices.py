"""Outlier detection for mistyped prices, which distort category revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cartlake.operators.frames import filter_not_null
from cartlake.operators.joins import join_lookup
from cartlake.operators.quantiles import exact_median
from cartlake.sources.parquet import read_table
from cartlake.sources.scratch import materialize, scratch_table


def price_outliers(
    spark: SparkSession, source_dir: str, factor: int = 3, min_units: int = 5
) -> DataFrame:
    """Return items priced more than `factor` times above or below their product's exact median.

    Products with fewer than `min_units` prices or a non-positive median are skipped. The median
    lies between the minimum and maximum price, so it is only computed for products whose price
    range is wide enough to contain an outlier.
    """
    items = filter_not_null(
        read_table(spark, source_dir, "order_items"), "product_id", "price"
    )
    price, median = col("price"), col("median")
    is_candidate = (count("*") >= min_units) & (F.max(price) > F.min(price) * factor)
    products = items.groupBy("product_id").agg(is_candidate.alias("is_suspect"))
    filtered_items = join_lookup(
        items, scratch_table(products.filter("is_suspect")), "product_id", "left_semi"
    )
    candidates = materialize(
        filtered_items.drop("shipping_limit_date", "freight_value")
    )
    median_prices = exact_median(candidates, ["product_id"], "price").filter(median > 0)
    return (
        join_lookup(candidates, median_prices, "product_id", "inner")
        .filter((price > median * factor) | (price * factor < median))
        .withColumn("median_price", median.cast("double"))
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "price",
            "median_price",
        )
    )
