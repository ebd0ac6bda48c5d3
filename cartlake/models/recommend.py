"""Product recommendations based on co-purchases, with a popularity fallback.

Products that appear in the same set of bulk orders form a family. Bulk orders generate family
pairs, and only small orders generate product pairs. Product ids count up from 1 and family ids
count down from -1, so either can be the `source` or `target` of a link.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
)

from cartlake.functions.ids import pack_ids, unpack_ids
from cartlake.functions.numbers import zero_if_null
from cartlake.models.shortlist import SCORE_DECIMALS, shortlist
from cartlake.models.training import DEFAULT_CUTOFF, is_before
from cartlake.operators.cooccurrence import multi_item_baskets
from cartlake.operators.frames import union_by_name, filter_not_null
from cartlake.operators.joins import join_lookup, salted_join
from cartlake.operators.ranking import rank_rows, top_n_rows_per_group
from cartlake.schemas import BUYER_ID, PURCHASED_AT
from cartlake.sources.parquet import read_table
from cartlake.sources.scratch import scratch_table
from cartlake.tables.entities import customer_profiles, orders_current

# Smoothing prior added to the antecedent's order count when computing a rule's confidence.
_PRIOR_ORDERS = 20
# Subtracted from every co-occurrence count, because a single co-occurrence is usually chance.
_CHANCE_COOCCURRENCES = 0.9
# These three only tune performance and do not affect results.
_MAX_SMALL_ORDER_SIZE = 64
_INITIAL_DEPTH = 32
_DEPTH_GROWTH_FACTOR = 6


def recommend_products(
    spark: SparkSession, source_dir: str, cutoff: date = DEFAULT_CUTOFF, n: int = 10
) -> DataFrame:
    """Return the top `n` unpurchased products for each buyer seen before the cutoff.

    A product's score is its share of all purchases plus the confidence of every association rule
    A -> B, where the buyer has purchased A and B is the product. Ties go to the smallest id.

    The result is equivalent to scoring every product for every buyer, but uses the threshold
    algorithm (Fagin, Lotem and Naor, 2001): links are scanned by descending strength, and the scan
    depth grows for buyers whose top `n` could still include an unseen product.
    """
    buyer_index, product_index, purchases = _purchase_history(spark, source_dir, cutoff)
    buyer_items = scratch_table(
        purchases.groupBy("buyer", "item").agg(count("*").alias("n_orders"))
    )
    n_purchases = buyer_items.count()
    basket_items = multi_item_baskets(purchases.select("basket", "item"))
    products = scratch_table(
        _rank_by_popularity(buyer_items).join(
            _assign_families(basket_items), "item", "left"
        )
    )
    links = _build_links(basket_items, products)

    profiles = _build_buyer_profiles(buyer_items, products)
    depth = _INITIAL_DEPTH
    scores = []
    while not scores or not profiles.isEmpty():
        bounded_profiles = _with_truncation_bound(profiles, links, depth)
        candidates = scratch_table(
            shortlist(
                _generate_candidates(bounded_profiles, links, products, depth),
                n,
                n_purchases,
            )
        )
        scores.append(
            _exact_scores(
                candidates.filter("is_settled"), bounded_profiles, links, depth
            )
        )
        pending_buyers = candidates.filter("NOT is_settled").select("buyer")
        profiles = scratch_table(
            join_lookup(profiles, pending_buyers, "buyer", "left_semi")
        )
        depth *= _DEPTH_GROWTH_FACTOR

    product_scores = join_lookup(
        union_by_name(scores), product_index, "item", "inner"
    ).repartition("buyer")
    total_scores = product_scores.groupBy("buyer", "product_id").agg(
        F.sum("score").alias("score")
    )
    order_by = [F.round("score", SCORE_DECIMALS).desc(), asc("product_id")]
    top_products = top_n_rows_per_group(
        unpack_ids(total_scores, "product_id"), ["buyer"], order_by, n
    )
    return unpack_ids(top_products.join(buyer_index, "buyer"), BUYER_ID).select(
        BUYER_ID, "rank_no", "product_id"
    )


def _purchase_history(
    spark: SparkSession, source_dir: str, cutoff: date
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the `buyer` index, the `item` index (in product id order) and each `basket`'s items.

    These integer surrogate keys are much smaller than even packed ids, so the original ids are
    only joined back for the final output.
    """
    orders = orders_current(spark, source_dir).filter(is_before(PURCHASED_AT, cutoff))
    customers = filter_not_null(customer_profiles(spark, source_dir), BUYER_ID)
    orders = pack_ids(orders, "order_id", "customer_id")
    customers = pack_ids(customers, "customer_id", BUYER_ID)
    buyer_orders = join_lookup(orders, customers, "customer_id", "inner").select(
        "order_id", BUYER_ID
    )
    buyer_orders = scratch_table(
        buyer_orders.withColumn("basket", monotonically_increasing_id())
    )
    buyer_index = scratch_table(
        buyer_orders.groupBy(BUYER_ID).agg(F.min("basket").alias("buyer"))
    )

    items = filter_not_null(read_table(spark, source_dir, "order_items"), "product_id")
    items = pack_ids(items, "order_id", "product_id")
    line_items = join_lookup(
        items,
        join_lookup(buyer_orders, buyer_index, BUYER_ID, "inner"),
        "order_id",
        "inner",
    )
    line_items = scratch_table(line_items.select("basket", "buyer", "product_id"))
    product_ids = unpack_ids(line_items.select("product_id").distinct(), "product_id")
    product_index = rank_rows(product_ids, [asc("product_id")]).withColumnRenamed(
        "rank_no", "item"
    )
    product_index = scratch_table(pack_ids(product_index, "product_id"))
    purchases = join_lookup(line_items, product_index, "product_id", "inner").select(
        "basket", "buyer", "item"
    )
    return buyer_index, product_index, scratch_table(purchases.distinct())


def _rank_by_popularity(buyer_items: DataFrame) -> DataFrame:
    """Return `n_buyers`, the popularity rank (`place`) and the rule `weight` for each `item`."""
    weight = (1 / (F.sum("n_orders") + _PRIOR_ORDERS)).alias("weight")
    sales = buyer_items.groupBy("item").agg(count("*").alias("n_buyers"), weight)
    ranked = rank_rows(sales, [desc("n_buyers"), asc("item")])
    return ranked.withColumnRenamed("rank_no", "place")


def _assign_families(basket_items: DataFrame) -> DataFrame:
    """Assign a `family` id to each item that appears in a bulk order."""
    bulk_items = basket_items.filter(col("size") > _MAX_SMALL_ORDER_SIZE)
    items = bulk_items.groupBy("item").agg(
        sort_array(collect_list("basket")).alias("baskets")
    )
    families = items.groupBy("baskets").agg((-F.min("item")).alias("family"))
    return join_lookup(items, families, "baskets", "inner").select("item", "family")


def _build_links(basket_items: DataFrame, products: DataFrame) -> DataFrame:
    """Build co-occurrence links, with `depth` ranking them per `source` by descending `strength`.

    The strengths of a product link and the corresponding family link sum to the two products'
    co-occurrence count minus the chance discount. Links to a product also carry that product's
    `family` and `n_buyers`.
    """
    enriched_items = join_lookup(
        basket_items, products.select("item", "family", "n_buyers"), "item", "inner"
    )
    is_bulk = col("size") > _MAX_SMALL_ORDER_SIZE
    basket_families = scratch_table(
        enriched_items.filter(is_bulk)
        .filter("item = -family")
        .select("basket", "family")
    )
    family_keys = ["source_family", "target_family"]
    family_pairs = salted_join(
        *(basket_families.toDF("basket", key) for key in family_keys), "basket"
    )
    bulk_counts = scratch_table(
        family_pairs.groupBy(family_keys).agg(count("*").alias("n_bulk"))
    )

    small_order_items = enriched_items.filter(~is_bulk)
    sources = small_order_items.selectExpr(
        "basket", "item AS source", "family AS source_family"
    )
    targets = small_order_items.selectExpr(
        "basket", "item AS target", "family AS target_family", "n_buyers"
    )
    item_pairs = sources.join(targets, "basket").filter("source != target")
    small_counts = scratch_table(
        item_pairs.groupBy("source", "target", "n_buyers", *family_keys).count()
    )
    has_families = isnotnull("source_family") & isnotnull("target_family")
    links = union_by_name(
        [
            join_lookup(small_counts.filter(has_families), bulk_counts, family_keys),
            small_counts.filter(~has_families),
        ]
    )
    discount = when(isnull("n_bulk"), _CHANCE_COOCCURRENCES).otherwise(0)
    strength = (col("count") - discount).alias("strength")
    family = col("target_family").alias("family")
    links = links.select("source", "target", strength, family, "n_buyers")
    family_links = bulk_counts.select(
        *family_keys, col("n_bulk") - _CHANCE_COOCCURRENCES
    )
    links = union_by_name([links, family_links.toDF("source", "target", "strength")])
    order_by = desc("strength"), desc("n_buyers"), "target"
    strength_window = Window.partitionBy("source").orderBy(*order_by)
    return scratch_table(links.withColumn("depth", row_number().over(strength_window)))


def _build_buyer_profiles(buyer_items: DataFrame, products: DataFrame) -> DataFrame:
    """Return each buyer's `weight` per purchased product, plus the total weight per family."""
    weighted_items = join_lookup(buyer_items, products, "item", "inner")
    family_weights = (
        filter_not_null(weighted_items, "family")
        .groupBy("buyer", "family")
        .agg(F.sum("weight"))
    )
    return scratch_table(
        weighted_items.selectExpr("buyer", "item AS source", "weight").union(
            family_weights
        )
    )


def _with_truncation_bound(
    profiles: DataFrame, links: DataFrame, depth: int
) -> DataFrame:
    """Add `slack`, an upper bound on the score contribution of any link beyond `depth`."""
    next_links = links.filter(col("depth") == depth + 1).select("source", "strength")
    slack = (col("weight") * zero_if_null("strength")).alias("slack")
    return scratch_table(
        join_lookup(profiles, next_links, "source").select(*profiles.columns, slack)
    )


def _generate_candidates(
    profiles: DataFrame, links: DataFrame, products: DataFrame, depth: int
) -> DataFrame:
    """Attach candidates within `depth` to each profile row, adding best sellers as source 0.

    Candidates are stored as one list per profile row to avoid shuffling a row per buyer and
    product. The first product beyond `depth` by popularity, overall and in each family, is a
    sentinel (`stands_in`) whose score is an upper bound for the unseen products.
    """
    family_rank = row_number().over(Window.partitionBy("family").orderBy("place"))
    ranked_by_family = filter_not_null(products, "family").withColumn(
        "seat", family_rank
    )
    top_per_family, top_overall = (
        df.filter(col(rank_col) <= depth + 1).select(
            "item", "family", "n_buyers", (col(rank_col) > depth).alias("stands_in")
        )
        for df, rank_col in ((ranked_by_family, "seat"), (products, "place"))
    )
    scanned_links = links.filter(col("depth") <= depth).withColumnRenamed(
        "target", "item"
    )
    scanned_links = scanned_links.join(profiles.select("source").distinct(), "source")
    family_links = scanned_links.filter("source < 0").selectExpr(
        "source", "item AS family"
    )
    candidates = union_by_name(
        [scanned_links, join_lookup(family_links, top_per_family, "family", "inner")]
    )

    best_sellers = _collect_candidate_arrays(
        top_overall.withColumn("strength", lit(0.0))
    )
    fallback_profiles = profiles.selectExpr(
        "buyer", "0L AS source", "0D AS weight", "0D AS slack"
    ).distinct()
    return union_by_name(
        [
            join_lookup(
                profiles, _collect_candidate_arrays(candidates, "source"), "source"
            ),
            fallback_profiles.crossJoin(best_sellers),
        ]
    )


def _collect_candidate_arrays(candidates: DataFrame, *keys: str) -> DataFrame:
    """Collect each key's candidates into parallel arrays, which are much smaller than structs."""
    fields = {
        name: zero_if_null(name).cast("int") for name in ("item", "family", "n_buyers")
    }
    fields |= {
        "strength": zero_if_null("strength"),
        "stands_in": col("stands_in").eqNullSafe(True),
    }
    candidate = struct(*(value.alias(name) for name, value in fields.items()))
    candidate_lists = candidates.groupBy(*keys).agg(
        collect_list(candidate).alias("offers")
    )
    return candidate_lists.select(
        *keys, *(col("offers")[name].alias(name) for name in fields)
    )


def _exact_scores(
    candidates: DataFrame, profiles: DataFrame, links: DataFrame, depth: int
) -> DataFrame:
    """Return each candidate's `score` terms: its lower bound `low` and its links beyond `depth`."""
    inexact = candidates.filter("NOT is_exact")
    target = when(col("source") > 0, col("item")).otherwise(col("family"))
    truncated_profiles = profiles.filter("slack > 0").drop("slack")
    probes = salted_join(
        inexact.select("buyer", "item", "family"), truncated_profiles, "buyer"
    )
    unscanned_links = links.filter(col("depth") > depth)
    contributions = join_lookup(
        probes.withColumn("target", target),
        unscanned_links,
        ["source", "target"],
        "inner",
    )
    lower_bounds = candidates.selectExpr("buyer", "item", "low AS score")
    return lower_bounds.union(
        contributions.selectExpr("buyer", "item", "weight * strength")
    )
