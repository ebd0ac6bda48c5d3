"""Silver tables: orders enriched with location, payments and reviews, and translated products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, min_by, struct, when

from cartlake.functions.dates import parse_timestamp
from cartlake.functions.ids import pack_ids, unpack_ids
from cartlake.functions.orders import delivery_delay
from cartlake.operators.dedup import deduplicate, nulls_last
from cartlake.operators.frames import filter_not_null
from cartlake.operators.joins import fan_out, join_lookup
from cartlake.schemas import DELIVERED_AT, ESTIMATED_DELIVERY_AT, PURCHASED_AT, SILVER
from cartlake.sources.parquet import ParquetFolder, read_table


def clean_orders(orders: DataFrame) -> DataFrame:
    """Drop rows with a null `order_id`, parse the timestamps and derive the delivery delay."""
    timestamp_cols = [
        parse_timestamp(name).alias(name)
        for name in (PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT)
    ]
    return (
        filter_not_null(orders, "order_id")
        .select("order_id", "customer_id", "order_status", *timestamp_cols)
        .withColumn("delivery_delay_days", delivery_delay())
    )


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Return the payment count, total value and first payment type for each order."""
    payment_sort_key = nulls_last("payment_sequential", "payment_type")
    return (
        filter_not_null(payments, "order_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("n_payments"),
            F.sum("payment_value").alias("payment_value"),
            min_by("payment_type", payment_sort_key).alias("payment_type"),
        )
    )


def aggregate_reviews(reviews: DataFrame) -> DataFrame:
    """Return the review count, mean score and latest score for each order.

    Unparseable answer timestamps sort as oldest. Ties on timestamp resolve to the lowest score.
    """
    score = col("review_score")
    recency = struct(parse_timestamp("review_answer_timestamp"), -score.cast("bigint"))
    return (
        filter_not_null(reviews, "order_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("n_reviews"),
            avg(score).alias("review_score"),
            max_by(score, when(score.isNotNull(), recency)).alias("latest_score"),
        )
    )


def add_location(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join customer state and city onto orders, with one row per matching customer record."""
    locations = customers.select("customer_id", "customer_state", "customer_city")
    return fan_out(orders, locations, "customer_id")


def add_weight(
    orders: DataFrame, customers: DataFrame, *location_cols: str
) -> DataFrame:
    """Join pre-aggregated customers onto orders, in place of `add_location` for aggregation jobs.

    Customer records with the same `location_cols` values do not fan out an order row. The row
    appears once, with `weight` set to the number of silver rows it represents.
    """
    customer_counts = customers.groupBy("customer_id", *location_cols).agg(
        count("*").alias("weight")
    )
    weight_lookup = (
        customer_counts if location_cols else customer_counts.filter("weight > 1")
    )
    return join_lookup(orders, weight_lookup, "customer_id").fillna({"weight": 1})


def merge_duplicate_orders(orders: DataFrame, *keys: str) -> DataFrame:
    """Group weighted orders by `order_id` and `keys`, summing their `weight`."""
    return orders.groupBy("order_id", *keys).agg(F.sum("weight").alias("weight"))


def filter_paid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Join the total `payment_value` onto orders, dropping orders that have none."""
    totals = aggregate_payments(payments).select("order_id", "payment_value")
    return join_lookup(
        orders, filter_not_null(totals, "payment_value"), "order_id", "inner"
    )


def add_payments_and_reviews(
    orders: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Join payment and review aggregates onto orders.

    Both are aggregated by `order_id` first, so the join cannot fan out. This also co-partitions
    them, so joining them to each other needs no extra shuffle.
    """
    order_aggregates = aggregate_payments(payments).join(
        aggregate_reviews(reviews), "order_id", "full"
    )
    return join_lookup(orders, order_aggregates, "order_id")


def enrich_orders(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build the silver table `orders_enriched`."""
    id_cols = "order_id", "customer_id"
    orders_with_location = add_location(
        pack_ids(clean_orders(orders), *id_cols), pack_ids(customers, "customer_id")
    )
    packed_details = (pack_ids(df, "order_id") for df in (payments, reviews))
    enriched = add_payments_and_reviews(orders_with_location, *packed_details)
    return unpack_ids(enriched, *id_cols).select(SILVER["orders_enriched"].names)


def translate_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Build the silver table `products_translated`, with one row per product id.

    Duplicate products resolve to the smallest category, then the smallest weight. Duplicate
    translations resolve to the smallest English name.
    """
    english_col = "product_category_name_english"
    category_lookup = translation.groupBy("product_category_name").agg(
        F.min(english_col).alias(english_col)
    )
    product_records = products.select(
        "product_id", "product_category_name", "product_weight_g"
    )
    deduplicated = deduplicate(
        product_records, ["product_id"], ["product_category_name", "product_weight_g"]
    )
    translated = join_lookup(deduplicated, category_lookup, "product_category_name")
    return translated.select(SILVER["products_translated"].names)


def orders_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders that have an id, with parsed timestamps (null if invalid) and delivery delay."""
    return clean_orders(read_table(spark, source_dir, "shop_orders"))


def payments_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate split payments to one total and one payment type per order."""
    return aggregate_payments(read_table(spark, source_dir, "order_payments"))


def reviews_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate reviews to the mean and latest score per order."""
    return aggregate_reviews(read_table(spark, source_dir, "order_reviews"))


def order_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the total `payment_value` per order, excluding nulls."""
    totals = payments_per_order(spark, source_dir).select("order_id", "payment_value")
    return filter_not_null(totals, "payment_value")


def order_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean `review_score` per order, excluding nulls."""
    scores = reviews_per_order(spark, source_dir).select("order_id", "review_score")
    return filter_not_null(scores, "review_score")


def weighted_orders(
    spark: SparkSession, source_dir: str, *location_cols: str
) -> DataFrame:
    """Return cleaned orders weighted by `add_weight`, without payments or reviews."""
    customers = read_table(spark, source_dir, "customers")
    return add_weight(orders_clean(spark, source_dir), customers, *location_cols)


def paid_orders(spark: SparkSession, source_dir: str, *location_cols: str) -> DataFrame:
    """Return `weighted_orders` with their `payment_value`, dropping orders that have none."""
    payments = read_table(spark, source_dir, "order_payments")
    return filter_paid_orders(
        weighted_orders(spark, source_dir, *location_cols), payments
    )


def silver_orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the silver order table. Duplicate source orders and customers yield duplicate rows."""
    source = ParquetFolder(spark, source_dir)
    input_tables = ("shop_orders", "customers", "order_payments", "order_reviews")
    return enrich_orders(*map(source.read, input_tables))


def silver_products_translated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the deduplicated silver product table, with English categories where available."""
    source = ParquetFolder(spark, source_dir)
    return translate_products(
        *map(source.read, ("products", "product_category_name_translation"))
    )
