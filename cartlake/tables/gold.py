"""Gold layer: revenue by state and by category, delivery delay by state, satisfaction by seller.

Revenue by state sums buyer payments; revenue by category sums item prices excluding freight. They
are different measures, so their totals do not reconcile. An order that appears twice in silver is
weighted twice in sums and means but counted as one order.

Every `orders` argument needs a `weight` column: the number of silver rows each row represents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    when,
)

from cartlake.functions.ids import pack_ids, unpack_ids
from cartlake.functions.numbers import rounded_ratio, rounded_score
from cartlake.functions.orders import is_delivered, weighted
from cartlake.operators.frames import union_by_name, filter_not_null
from cartlake.operators.joins import join_lookup
from cartlake.schemas import (
    CATEGORY_REVENUE,
    DELIVERY_DELAY,
    REGION_REVENUE,
    SELLER_SATISFACTION,
)
from cartlake.sources.parquet import read_table
from cartlake.sources.scratch import scratch_table
from cartlake.tables import silver

GoldTables = dict[str, DataFrame]

_CATEGORY = "product_category_name_english"

# Column aliases that map the four gold tables to a common schema for the union.
_COMMON_COLUMN_ALIASES = {
    REGION_REVENUE: {
        "customer_state": "group_key",
        "ca_moyen": "mean_value",
        "nb_commandes": "n",
    },
    CATEGORY_REVENUE: {_CATEGORY: "group_key", "nb_produits_vendus": "n"},
    DELIVERY_DELAY: {
        "customer_state": "group_key",
        "delai_moyen_jours": "mean_value",
        "nb_commandes_livrees": "n",
    },
    SELLER_SATISFACTION: {
        "seller_id": "group_key",
        "note_moyenne": "mean_value",
        "nb_avis": "n",
    },
}


def sum_region_revenue(orders: DataFrame) -> DataFrame:
    """Compute revenue, distinct count and mean value of paid, delivered orders per state."""
    return finalize_region_revenue(_delivered_totals_by_state(orders, "payment_value"))


def finalize_region_revenue(totals: DataFrame) -> DataFrame:
    """Build the gold revenue rows from each state's `total`, `n_rows` and `n_orders`."""
    return totals.select(
        "customer_state",
        col("total").cast("double").alias("total_ca"),
        col("n_orders").alias("nb_commandes"),
        rounded_ratio(col("total"), col("n_rows")).alias("ca_moyen"),
    )


def average_delivery_delay(orders: DataFrame) -> DataFrame:
    """Compute the mean delay in days and the distinct order count per state.

    Only delivered orders with a non-null delay are included.
    """
    return _finalize_delivery_delay(
        _delivered_totals_by_state(orders, "delivery_delay_days")
    )


def _finalize_delivery_delay(totals: DataFrame) -> DataFrame:
    return totals.select(
        "customer_state",
        rounded_ratio(col("total"), col("n_rows")).alias("delai_moyen_jours"),
        col("n_orders").alias("nb_commandes_livrees"),
    )


def _delivered_totals_by_state(orders: DataFrame, measure: str) -> DataFrame:
    return (
        filter_not_null(orders.filter(is_delivered()), measure)
        .groupBy("customer_state")
        .agg(
            F.sum(weighted(measure)).alias("total"),
            F.sum("weight").alias("n_rows"),
            count_distinct("order_id").alias("n_orders"),
        )
    )


def sum_category_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute item revenue and units sold for delivered orders per English category.

    Items are aggregated by product before the category join, so only product totals are
    shuffled a second time.
    """
    return _finalize_category_revenue(
        _delivered_totals_by_product(orders, items), products
    )


def _delivered_totals_by_product(orders: DataFrame, items: DataFrame) -> DataFrame:
    delivered = silver.merge_duplicate_orders(orders.filter(is_delivered()))
    units = when(isnotnull("order_item_id"), col("weight")).otherwise(0)
    return (
        join_lookup(
            filter_not_null(items, "product_id"), delivered, "order_id", "inner"
        )
        .groupBy("product_id")
        .agg(
            F.sum(weighted("price")).alias("revenue"),
            F.sum(units).alias("units"),
            count("price").alias("n_priced"),
            count("*").alias("n_rows"),
        )
    )


def _finalize_category_revenue(totals: DataFrame, products: DataFrame) -> DataFrame:
    revenue = when(col("n_priced") > 0, col("revenue"))
    return (
        totals.join(filter_not_null(products, _CATEGORY), "product_id")
        .groupBy(_CATEGORY)
        .agg(
            F.sum(revenue).cast("double").alias("total_ca"),
            F.sum("units").alias("nb_produits_vendus"),
        )
    )


def average_seller_scores(
    orders: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute the unit-weighted mean order score per seller and state, across all order statuses.

    `nb_avis` counts reviewed units, not reviews.
    """
    return finalize_seller_scores(_score_totals_by_seller(orders, items), sellers)


def _score_totals_by_seller(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sum scores per seller as decimals so that retractions introduce no floating-point error."""
    order_scores = (
        filter_not_null(orders, "review_score")
        .groupBy("order_id")
        .agg(
            F.sum("weight").alias("copies"),
            F.sum(weighted("review_score")).alias("score_total"),
        )
    )
    return (
        join_lookup(count_seller_units(items), order_scores, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.sum((col("units") * col("score_total")).cast("decimal(38,15)")).alias(
                "total"
            ),
            F.sum(col("units") * col("copies")).alias("n_rows"),
            count("*").alias("n_orders"),
        )
    )


def count_seller_units(items: DataFrame) -> DataFrame:
    """Count `units` per order and seller."""
    return items.groupBy("order_id", "seller_id").agg(count("*").alias("units"))


def finalize_seller_scores(totals: DataFrame, sellers: DataFrame) -> DataFrame:
    """Build one gold row per seller and state from `total`, `n_rows` and `n_orders`."""
    record_counts = sellers.groupBy("seller_id", "seller_state").agg(
        count("*").alias("n_records")
    )
    return totals.join(record_counts, "seller_id", "left").select(
        "seller_id",
        "seller_state",
        rounded_score(col("total").cast("double") / col("n_rows")).alias(
            "note_moyenne"
        ),
        (col("n_rows") * coalesce("n_records", lit(1))).alias("nb_avis"),
        col("n_orders").alias("nb_commandes"),
    )


def derive_gold(
    orders: DataFrame, products: DataFrame, items: DataFrame, sellers: DataFrame
) -> GoldTables:
    """Build all four gold tables, keyed by name, from the two silver tables, items and sellers."""
    return finalize_gold(compute_gold_totals(orders, items), products, sellers)


def compute_gold_totals(orders: DataFrame, items: DataFrame) -> GoldTables:
    """Compute exact totals for each gold table: a key, then measures additive across orders."""
    orders = pack_ids(orders, "order_id")
    items = pack_ids(items, "order_id", "product_id", "seller_id")
    return {
        REGION_REVENUE: _delivered_totals_by_state(orders, "payment_value"),
        CATEGORY_REVENUE: unpack_ids(
            _delivered_totals_by_product(orders, items), "product_id"
        ),
        DELIVERY_DELAY: _delivered_totals_by_state(orders, "delivery_delay_days"),
        SELLER_SATISFACTION: unpack_ids(
            _score_totals_by_seller(orders, items), "seller_id"
        ),
    }


def update_gold_totals(
    totals: GoldTables, removed: GoldTables, added: GoldTables
) -> GoldTables:
    """Subtract `removed` from `totals` and add `added`, dropping keys with no rows left.

    All three are `compute_gold_totals` results and must cover whole orders.
    """

    def apply_deltas(table: str) -> DataFrame:
        key, *measures = totals[table].columns
        negated = removed[table].select(
            key, *((-col(name)).alias(name) for name in measures)
        )
        grouped = union_by_name([totals[table], negated, added[table]]).groupBy(key)
        return grouped.agg(*(F.sum(name).alias(name) for name in measures)).filter(
            "n_rows > 0"
        )

    return {table: apply_deltas(table) for table in totals}


def finalize_gold(
    totals: GoldTables, products: DataFrame, sellers: DataFrame
) -> GoldTables:
    """Build all four gold tables, keyed by name, from the output of `compute_gold_totals`."""
    return {
        REGION_REVENUE: finalize_region_revenue(totals[REGION_REVENUE]),
        CATEGORY_REVENUE: _finalize_category_revenue(
            totals[CATEGORY_REVENUE], products
        ),
        DELIVERY_DELAY: _finalize_delivery_delay(totals[DELIVERY_DELAY]),
        SELLER_SATISFACTION: finalize_seller_scores(
            totals[SELLER_SATISFACTION], sellers
        ),
    }


def union_gold_tables(tables: GoldTables) -> DataFrame:
    """Union all four gold tables into a common schema."""
    return union_by_name(
        tables[table].withColumnsRenamed(aliases).withColumn("table_name", lit(table))
        for table, aliases in _COMMON_COLUMN_ALIASES.items()
    ).select("table_name", "group_key", "seller_state", "total_ca", "mean_value", "n")


def gold_tables(spark: SparkSession, source_dir: str) -> GoldTables:
    """Build all four gold tables directly from source, evaluating the silver orders only once."""
    orders = silver.add_payments_and_reviews(
        silver.weighted_orders(spark, source_dir, "customer_state"),
        read_table(spark, source_dir, "order_payments"),
        read_table(spark, source_dir, "order_reviews"),
    )
    keys = ("order_id", "customer_state", "order_status")
    measures = ("weight", "delivery_delay_days", "payment_value", "review_score")
    return derive_gold(
        scratch_table(orders.select(*keys, *measures)),
        silver.silver_products_translated(spark, source_dir),
        read_table(spark, source_dir, "order_items"),
        read_table(spark, source_dir, "sellers"),
    )


def gold_revenue_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue, order count and mean order value for delivered orders per customer state."""
    return sum_region_revenue(silver.paid_orders(spark, source_dir, "customer_state"))


def gold_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return item revenue and units sold for delivered orders per English product category."""
    return sum_category_revenue(
        silver.weighted_orders(spark, source_dir),
        read_table(spark, source_dir, "order_items"),
        silver.silver_products_translated(spark, source_dir),
    )


def gold_delivery_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return mean days from estimated to actual delivery per customer state; negative is early."""
    return average_delivery_delay(
        silver.weighted_orders(spark, source_dir, "customer_state")
    )


def gold_seller_satisfaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean review score and counts of reviewed units and orders per seller."""
    orders = silver.merge_duplicate_orders(silver.weighted_orders(spark, source_dir))
    return average_seller_scores(
        orders.join(silver.order_scores(spark, source_dir), "order_id"),
        read_table(spark, source_dir, "order_items"),
        read_table(spark, source_dir, "sellers"),
    )
