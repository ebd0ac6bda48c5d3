"""Market basket analysis. Ignores quantities and duplicate rows; includes orders of any size."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    size,
    sort_array,
)

from cartlake.operators.cooccurrence import (
    count_cooccurring_items,
    repeated_pairs,
    multi_item_baskets,
    spanning_edges,
)
from cartlake.operators.frames import filter_not_null
from cartlake.operators.graph import basket_pagerank, connected_components
from cartlake.operators.joins import join_lookup
from cartlake.sources.parquet import read_table
from cartlake.sources.scratch import materialize
from cartlake.tables.entities import product_categories


def _read_order_products(spark: SparkSession, source_dir: str) -> DataFrame:
    items = read_table(spark, source_dir, "order_items")
    return filter_not_null(items, "order_id", "product_id").select(
        "order_id", "product_id"
    )


def _basket_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return materialize(
        _read_order_products(spark, source_dir).toDF("basket", "item").distinct()
    )


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, for cross-selling.

    `lift` is the ratio of observed co-occurrences to those expected under independence.
    """
    basket_items = _basket_items(spark, source_dir)
    n_orders = basket_items.agg(count_distinct("basket")).scalar()
    item_counts = basket_items.groupBy("item").count()
    pairs = repeated_pairs(multi_item_baskets(basket_items))
    for side in ("a", "b"):
        pairs = join_lookup(pairs, item_counts.toDF(side, f"n_{side}"), side)
    lift = col("n_both") / col("n_a") * n_orders / col("n_b")
    return pairs.withColumn("lift", lift).withColumnsRenamed(
        {"a": "product_a", "b": "product_b"}
    )


def product_copurchase_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group products by connected component of the co-purchase graph.

    An edge connects products that share at least two orders. `group_id` is the smallest product id
    in the component. An isolated product forms its own group.
    """
    edges = spanning_edges(multi_item_baskets(_basket_items(spark, source_dir)))
    components = connected_components(edges)
    items = filter_not_null(read_table(spark, source_dir, "order_items"), "product_id")
    products = items.select(col("product_id").alias("node")).distinct()
    product_components = materialize(
        products.join(components, "node", "left").select(
            col("node").alias("product_id"),
            coalesce("component", "node").alias("component"),
        )
    )
    groups = product_components.groupBy("component").agg(
        F.min("product_id").alias("group_id"), count("*").alias("group_size")
    )
    return join_lookup(product_components, groups, "component").drop("component")


def product_basket_rank(
    spark: SparkSession, source_dir: str, iterations: int = 10
) -> DataFrame:
    """Compute product centrality in the co-purchase graph, to pick anchor products for promotions.

    `score` is PageRank with edges weighted by shared orders; `n_links` is the product's degree.
    """
    baskets = multi_item_baskets(_basket_items(spark, source_dir))
    ranked = count_cooccurring_items(baskets).join(
        basket_pagerank(baskets, iterations), "item"
    )
    return ranked.toDF("product_id", "n_links", "score")


def frequent_category_sets(
    spark: SparkSession,
    source_dir: str,
    support_denominator: int = 500,
    min_orders: int = 3,
) -> DataFrame:
    """Find frequent itemsets of two or more categories, for product bundling.

    An itemset is frequent if its support is at least `1 / support_denominator` and it appears in
    at least `min_orders` orders. Basket size is bounded by the number of translated categories,
    regardless of order size.
    """
    categories = product_categories(spark, source_dir)
    baskets = materialize(
        join_lookup(
            _read_order_products(spark, source_dir), categories, "product_id", "inner"
        )
        .groupBy("order_id")
        .agg(collect_set("category").alias("items"))
        .select("items")
    )
    is_multi_category = size("items") >= 2
    n_baskets, n_multi_category = baskets.agg(
        count("*"), count_if(is_multi_category)
    ).first()
    min_count = max(min_orders, math.ceil(n_baskets / support_denominator))
    # FP-growth rounds `minSupport * n_multi_category` up; subtract 0.5 to get exactly `min_count`.
    min_support = (min_count - 0.5) / max(n_multi_category, min_count)
    itemsets = (
        FPGrowth(minSupport=min_support)
        .fit(baskets.filter(is_multi_category))
        .freqItemsets
    )
    return itemsets.filter(is_multi_category & (col("freq") >= min_count)).select(
        array_join(sort_array("items"), "|").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("n_orders"),
    )
