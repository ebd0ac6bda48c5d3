"""Iterative graph algorithms that checkpoint intermediate results to shared storage."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from cartlake.operators.iteration import iterate
from cartlake.operators.joins import join_lookup
from cartlake.sources.scratch import scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with a representative `component` node.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node
    with the smallest hash within two hops. The graph shrinks by a constant factor per iteration, so
    even a chain takes only O(log n) iterations, and a star takes one.
    """
    edges = scratch_table(edges.select("a", "b"))
    merge_maps = []
    for iteration in count():
        merge_maps.append(scratch_table(_merge_targets(edges, seed=iteration)))
        edges = scratch_table(_contract(edges, merge_maps[-1]))
        if edges.isEmpty():
            break

    components = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        resolved = join_lookup(
            merge_map, components.toDF("component", "final"), "component"
        )
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    one_hop_min = symmetric_edges.groupBy("b").agg(
        F.min(least(*hashed_endpoints)).alias("least")
    )
    two_hop_groups = join_lookup(symmetric_edges, one_hop_min, "b").groupBy(
        col("a").alias("node")
    )
    return two_hop_groups.agg(F.min("least")["node"].alias("component"))


def _contract(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    relabeled = join_lookup(
        join_lookup(edges, merge_map.toDF("a", "x"), "a"), merge_map.toDF("b", "y"), "b"
    )
    cross_edges = relabeled.filter(col("x") != col("y"))
    return cross_edges.select(
        least("x", "y").alias("a"), greatest("x", "y").alias("b")
    ).distinct()


def basket_pagerank(
    basket_items: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `item`, weighting edges by co-occurrence count.

    `basket_items` comes from `multi_item_baskets`. Item-to-item edges are never materialized.
    Instead, each item sends an equal contribution to each of its baskets and receives their totals,
    so an iteration is linear in the input rows regardless of basket size. A synthetic basket with a
    negative id subtracts each item's own contributions. Items use integer ids until the final join.
    """
    items = scratch_table(
        basket_items.groupBy("item")
        .agg(
            F.count("*").alias("n_baskets"), (1 / F.sum(col("size") - 1)).alias("pays")
        )
        .withColumn("node", monotonically_increasing_id())
    )
    basket_edges = join_lookup(basket_items, items, "item").selectExpr(
        "basket", "node", "pays", "1 AS takes"
    )
    edges = scratch_table(
        basket_edges.union(items.selectExpr("-1 - node", "node", "pays", "-n_baskets"))
    )
    uniform_score = 1 / max(items.count(), 1)
    contribution_sum = F.sum(col("score") * col("pays")).alias("pot")
    score = (1 - damping) * uniform_score + damping * F.sum(col("pot") * col("takes"))

    def update_scores(scores: DataFrame) -> DataFrame:
        basket_totals = (
            join_lookup(edges, scores, "node", "inner")
            .groupBy("basket")
            .agg(contribution_sum)
        )
        return (
            join_lookup(edges, basket_totals, "basket", "inner")
            .groupBy("node")
            .agg(score.alias("score"))
        )

    scores = iterate(
        update_scores,
        items.select("node", lit(uniform_score).alias("score")),
        iterations,
    )
    return items.join(scores, "node").select("item", "score")
