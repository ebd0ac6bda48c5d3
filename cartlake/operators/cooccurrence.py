"""Item co-occurrence, computed without generating all item pairs of a very large basket.

The functions take one row per `basket` and `item`. They rely on the prefix filter from
set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006): an item's largest basket only needs to be
probed, not expanded into pairs. A bulk order that holds a third of all rows is the largest basket
of every item in it, so it costs one row per item. All results are exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from cartlake.functions.numbers import zero_if_null
from cartlake.operators.joins import join_lookup, salted_join
from cartlake.operators.ranking import rank_rows
from cartlake.sources.scratch import materialize, scratch_table

_WORD_BITS = 64


def multi_item_baskets(basket_items: DataFrame) -> DataFrame:
    """Filter to baskets with at least two items and add the basket `size` to each row.

    Basket ids are replaced with non-negative integers, which are cheaper to shuffle and compare.
    """
    sizes = (
        basket_items.groupBy("basket").agg(count("*").alias("size")).filter("size > 1")
    )
    basket_index = scratch_table(
        sizes.withColumn("number", monotonically_increasing_id())
    )
    indexed = join_lookup(basket_items, basket_index, "basket", "inner")
    return scratch_table(indexed.selectExpr("number AS basket", "item", "size"))


def repeated_pairs(basket_items: DataFrame) -> DataFrame:
    """Return item pairs `a` < `b` that co-occur in at least two baskets, with the count `n_both`.

    `basket_items` comes from `multi_item_baskets`. Of the baskets that two items share, only the
    largest can be either item's largest basket. A repeated pair therefore always co-occurs in the
    smaller baskets, and a single lookup determines whether it also shares that largest one.
    """
    non_largest = materialize(
        _exclude_largest_baskets(basket_items, _largest_baskets(basket_items))
    )
    left = non_largest.select(
        "basket", col("item").alias("a"), col("largest").alias("largest_a")
    )
    right = non_largest.select(
        "basket", col("item").alias("b"), col("largest").alias("largest_b")
    )
    pairs = salted_join(left, right, "basket").filter(col("a") < col("b"))

    a_has_smaller_max = col("largest_a") < col("largest_b")
    candidates = pairs.groupBy(
        "a",
        "b",
        least("largest_a", "largest_b")["basket"].alias("basket"),
        when(a_has_smaller_max, col("b")).otherwise(col("a")).alias("item"),
    ).agg(count("*").alias("n_met"))

    probed = join_lookup(candidates, basket_items, ["basket", "item"])
    n_both = col("n_met") + col("size").isNotNull().cast("int")
    return probed.select("a", "b", n_both.alias("n_both")).filter(col("n_both") >= 2)


def spanning_edges(basket_items: DataFrame) -> DataFrame:
    """Return a subset of the `repeated_pairs` edges (`a`, `b`) with the same connected components.

    A bulk order placed twice forms a clique of repeated pairs, but a star gives the same
    connectivity. Two items in two baskets form a 4-cycle, and each cycle is traversed from its
    highest-degree vertex (Chiba and Nishizeki, 1985). Starting from an item yields the pair itself.
    Starting from a basket yields all items common to two baskets, each linked to the smallest one.
    """
    item_degrees = basket_items.groupBy("item").agg(count("*").alias("n_baskets"))
    bipartite_edges = scratch_table(
        join_lookup(basket_items, item_degrees.filter("n_baskets > 1"), "item", "inner")
    )

    def find_two_hop_paths(
        vertex_col: str, degree_col: str, via: str, start_filter: str
    ) -> DataFrame:
        rank = struct(degree_col, vertex_col)
        starts = bipartite_edges.filter(start_filter).select(via, rank.alias("start"))
        paths = salted_join(bipartite_edges.select(via, rank.alias("end")), starts, via)
        endpoints = [col(name)[vertex_col].alias(name) for name in ("start", "end")]
        return paths.filter(col("end") < col("start")).select(*endpoints, via)

    item_paths = find_two_hop_paths(
        "item", "n_baskets", via="basket", start_filter="n_baskets > size"
    )
    pairs = (
        item_paths.groupBy("start", "end")
        .count()
        .filter("count > 1")
        .select("start", "end")
    )

    basket_paths = materialize(
        find_two_hop_paths(
            "basket", "size", via="item", start_filter="size >= n_baskets"
        )
    )
    hubs = basket_paths.groupBy("start", "end").agg(F.min("item").alias("hub"))
    star_edges = join_lookup(basket_paths, hubs, ["start", "end"], "inner").filter(
        "hub != item"
    )
    return pairs.union(star_edges.select("hub", "item").distinct()).toDF("a", "b")


def count_cooccurring_items(basket_items: DataFrame) -> DataFrame:
    """Count the distinct other items that share a basket with each `item`, as `n_partners`.

    `basket_items` comes from `multi_item_baskets`. The count follows from the union of an item's
    baskets: the size of the largest, plus the items added by its other bulk baskets, plus those
    added by its small ones. Items with the same bulk baskets form a `family`, and the second term
    is computed once per family. Baskets are stored as bitmaps of 64-bit words. Items are indexed
    basket by basket so that the bitmaps of large baskets are dense.
    """
    is_bulk = col("size") > _WORD_BITS
    digests = [bit_xor(when(is_bulk, xxhash64(lit(seed), "basket"))) for seed in (1, 2)]
    item_aggs = F.max(struct("size", "basket")).alias("largest"), array(digests).alias(
        "family"
    )
    item_index = rank_rows(
        basket_items.groupBy("item").agg(*item_aggs), [desc("largest"), asc("item")]
    )
    indexed = join_lookup(basket_items, item_index, "item", "inner").withColumn(
        "largest", col("largest.basket")
    )
    indexed = scratch_table(indexed)
    bit_offset = pmod("rank_no", _WORD_BITS).cast("int")
    bitmaps = indexed.groupBy(
        "basket", expr(f"rank_no div {_WORD_BITS}").alias("word")
    ).agg(
        bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_offset)).alias(
            "bits"
        )
    )

    def subtract_bitmaps(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        joined = join_lookup(left, right.toDF(key, "word", "known"), [key, "word"])
        return joined.withColumn("bits", expr("bits & ~coalesce(known, 0)")).drop(
            "known"
        )

    def union_minus_largest(memberships: DataFrame, *keys: str) -> DataFrame:
        words = salted_join(memberships, bitmaps, "basket").groupBy(
            *keys, "largest", "word"
        )
        return subtract_bitmaps(
            words.agg(bit_or("bits").alias("bits")), bitmaps, "largest"
        )

    non_largest = indexed.filter("basket != largest").drop("rank_no")
    bulk_bitmaps = union_minus_largest(
        non_largest.filter(is_bulk).drop("item").distinct(), "family"
    )
    bulk_bitmaps = bulk_bitmaps.select("family", "word", "bits")
    small_bitmaps = subtract_bitmaps(
        union_minus_largest(non_largest.filter(~is_bulk), "item", "family"),
        bulk_bitmaps,
        "family",
    )

    family_counts = bulk_bitmaps.groupBy("family").agg(
        F.sum(bit_count("bits")).alias("n")
    )
    largest = join_lookup(indexed.filter("basket = largest"), family_counts, "family")
    counts = largest.select("item", (col("size") - 1 + zero_if_null("n")).alias("n"))
    counts = counts.union(small_bitmaps.select("item", bit_count("bits")))
    return counts.groupBy("item").agg(F.sum("n").alias("n_partners"))


def _largest_baskets(basket_items: DataFrame) -> DataFrame:
    """Return the `size` and id of each item's `largest` basket, breaking ties by id."""
    return basket_items.groupBy("item").agg(
        F.max(struct("size", "basket")).alias("largest")
    )


def _exclude_largest_baskets(basket_items: DataFrame, largest: DataFrame) -> DataFrame:
    joined = join_lookup(basket_items, largest, "item", "inner")
    return joined.filter(col("basket") != col("largest.basket")).drop("size")
