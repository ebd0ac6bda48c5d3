"""Tests for the operators, run with many shuffle partitions to simulate a cluster."""

import random
import re
import statistics
from collections import defaultdict
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    floor,
    lit,
    md5,
    rand,
    spark_partition_id,
    when,
)

from cartlake.operators.cooccurrence import (
    count_cooccurring_items,
    repeated_pairs,
    multi_item_baskets,
    spanning_edges,
)
from cartlake.operators.dedup import deduplicate
from cartlake.operators.graph import basket_pagerank, connected_components
from cartlake.operators.iteration import iterate
from cartlake.operators.joins import (
    fan_out,
    join_null_safe,
    build_key_filter,
    join_lookup,
    salted_join,
)
from cartlake.operators.proximity import join_within_radius
from cartlake.operators.quantiles import (
    exact_median,
    exact_percentiles,
    compute_order_statistics,
)
from cartlake.operators.ranking import rank_rows, top_n_rows, top_n_rows_per_group
from tests import brute_force
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_rows,
    get_executed_plan,
    settings,
)


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


def count_rows_per_partition(df):
    return [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", [("a", 1, "x"), ("a", 1, "y"), ("b", 2, None), (None, 3, None)]),
        ("inner", [("a", 1, "x"), ("a", 1, "y")]),
        ("left_semi", [("a", 1)]),
        ("left_anti", [("b", 2), (None, 3)]),
    ],
)
def test_join_lookup_matches_equi_join(spark, how, expected):
    df = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "key string, n int")
    lookup_df = spark.createDataFrame(
        [("a", "x"), ("a", "y"), (None, "z")], "key string, tag string"
    )
    assert_rows(join_lookup(df, lookup_df, "key", how), expected)


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_join_lookup_splits_skewed_partition(spark, hot_key):
    id_str = col("id").cast("string")
    key = when(rand(1) < 1 / 3, lit(hot_key)).otherwise(id_str)
    df = spark.range(0, 90_000, numPartitions=12).select(
        key.alias("key"), md5(id_str).alias("v")
    )
    lookup_df = spark.range(5_000).groupBy(id_str.alias("key")).count()

    def get_max_partition_size(joined_df):
        partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
            count("*"), F.max("v"), F.max("count")
        )
        return max(row[1] for row in partition_stats_df.collect())

    with settings(spark, {"spark.sql.shuffle.partitions": 64}):
        assert get_max_partition_size(df.join(lookup_df, "key", "left")) > 29_000
        assert get_max_partition_size(join_lookup(df, lookup_df, "key")) < 5_000
        aggregated_df = (
            join_lookup(df, lookup_df, "key")
            .groupBy("key")
            .agg(F.max("v"), F.max("count"))
        )
        assert "skew=true" in get_executed_plan(aggregated_df)


@pytest.mark.parametrize("min_hot_rows", [1, 3, 1000])
def test_fan_out_matches_left_join_for_any_hot_key_threshold(spark, min_hot_rows):
    left_df = spark.createDataFrame(
        enumerate(["hot", "hot", "cold", "lone", None]), ["x", "key"]
    )
    right_df = spark.createDataFrame(
        enumerate([*["hot"] * 5, "cold", "unused", None]), ["y", "key"]
    )
    expected = left_df.join(right_df, "key", "left").select("x", "key", "y").collect()
    assert_rows(fan_out(left_df, right_df, "key", min_hot_rows), expected)


def test_fan_out_splits_hot_key_on_right_side(spark):
    left_df = spark.range(100).selectExpr("string(id) AS key")
    columns = ("string(if(id % 3 = 0, 0, id)) AS key", "md5(string(id)) AS v")
    right_df = spark.range(0, 90_000, numPartitions=12).selectExpr(*columns)
    with settings(spark, {"spark.sql.shuffle.partitions": 64}):
        partition_stats_df = (
            fan_out(left_df, right_df, "key")
            .groupBy(spark_partition_id())
            .agg(count("v"))
        )
        sizes = [n for _, n in partition_stats_df.collect()]
    assert sum(sizes) == 30_066 and max(sizes) < 5_000


def test_salted_join_distributes_hot_key_and_matches_inner_join(spark):
    left_rows = (
        [("hot", n) for n in range(200)] + [("cold", 1)] * 2 + [("lone", 2), (None, 3)]
    )
    right_rows = [("hot", n) for n in range(30)] + [("cold", 7), (None, 8)]
    left_df = spark.createDataFrame(left_rows, "key string, x int")
    right_df = spark.createDataFrame(right_rows, "key string, y int")
    joined_df = salted_join(left_df, right_df, "key", min_hot_rows=25)
    assert_rows(joined_df, left_df.join(right_df, "key").collect())
    assert max(count_rows_per_partition(joined_df)) < joined_df.count() / 2


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
@pytest.mark.parametrize(
    ("join", "n_left", "n_right", "value"),
    [(fan_out, 1_000, 12_000, "0"), (salted_join, 2_000, 2_000, "id")],
)
def test_hot_key_on_both_sides_stays_split_after_aqe_coalescing(
    spark, join, n_left, n_right, value, broadcast_bytes
):
    left_df = spark.range(n_left).selectExpr("string(id < 0) AS key", f"{value} AS x")
    right_df = spark.range(n_right).selectExpr("string(id < 0) AS key", f"{value} AS y")
    coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
    }
    with settings(spark, coalesce_conf):
        sizes = count_rows_per_partition(join(left_df, right_df, "key"))
    assert sum(sizes) == n_left * n_right and max(sizes) < sum(sizes) / 8


@pytest.mark.parametrize(
    ("n_keys", "most_bytes", "step"),
    [
        (3, 1 << 20, "Filter"),
        (500, 1 << 20, "BroadcastHashJoin"),
        (500, 100, "hashpartitioning"),
    ],
)
def test_key_filter_returns_same_rows_for_every_strategy(
    spark, monkeypatch, n_keys, most_bytes, step
):
    monkeypatch.setattr("cartlake.operators.joins._MAX_BROADCAST_BYTES", most_bytes)
    batch_df, target_df = (
        spark.range(n).selectExpr("nullif(id, 0) AS key") for n in (n_keys, 1_000)
    )
    filtered_df = target_df.transform(build_key_filter(batch_df.union(batch_df), "key"))
    assert_rows(filtered_df, batch_df.collect())
    assert step in get_executed_plan(filtered_df)


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame([(None, 1), ("", 2)], "key string, x int")
    right_df = spark.createDataFrame([(None, 3)], "key string, y int")
    assert_rows(join_null_safe(left_df, right_df, "key"), [(None, 1, 3)])


@pytest.mark.parametrize("n_partitions", [1, 3, 7])
def test_deduplicate_is_independent_of_partitioning(spark, n_partitions):
    rows = [
        ("k", None, "a"),
        ("k", 2, None),
        ("k", 2, "z"),
        ("k", 3, "a"),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "key string, n int, tag string").repartition(
        n_partitions
    )
    assert_rows(deduplicate(df, ["key"], ["n"]), [("k", 2, "z"), (None, None, None)])


def test_deduplicate_shuffles_one_row_per_task_for_hot_key(spark):
    duplicates_df = spark.range(0, 50_000, numPartitions=4).selectExpr(
        "id < 0 AS key", "id % 2 AS n"
    )
    deduped_df = deduplicate(duplicates_df, ["key"], ["n"])
    assert_rows(deduped_df, [(False, 0)])
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*, 1, Partial", get_executed_plan(deduped_df)
    )


def test_iterate_reuses_exchange_and_truncates_lineage_at_checkpoint(spark):
    increments_df = spark.range(3).selectExpr("id AS key", "id * 10 AS gain")
    results = []

    def step(state_df):
        grouped = join_lookup(increments_df, state_df, "key", "inner").groupBy("key")
        results.append(grouped.agg(F.sum(col("n") + col("gain")).alias("n")))
        return results[-1]

    assert_rows(
        iterate(step, increments_df.selectExpr("key", "key AS n"), 7),
        [(0, 0), (1, 71), (2, 142)],
    )
    assert "ReusedExchange" in get_executed_plan(results[4])
    assert get_executed_plan(results[5]).count("Join") == 1


def test_ranks_and_running_totals_continue_across_partitions(spark):
    rng = random.Random(0)
    teams, amounts = ["a", "a", None], [5, 5, 1, 9]
    rows = [(rng.choice(teams), n, Decimal(rng.choice(amounts))) for n in range(500)]
    df = spark.createDataFrame(rows, "team string, id int, amount decimal(10,2)")
    ranked_df = rank_rows(
        df, [desc("amount"), asc("id")], within=["team"], accumulate="amount"
    )

    expected = []
    for team in ("a", None):
        team_rows = sorted(
            (row for row in rows if row[0] == team), key=lambda row: (-row[2], row[1])
        )
        totals = list(accumulate(row[2] for row in team_rows))
        expected += [
            (n + 1, *row, totals[n], totals[-1]) for n, row in enumerate(team_rows)
        ]
    assert_rows(ranked_df, expected)
    assert "SinglePartition" not in get_executed_plan(ranked_df)


def test_top_n_applies_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("team", (col("id") < 2).cast("int"))
    top_df = top_n_rows(df, [desc("id")], 2)
    assert_rows(top_df, [(1, 999, 0), (2, 998, 0)])
    assert "TakeOrderedAndProject" in get_executed_plan(top_df)

    top_df = top_n_rows_per_group(df, ["team"], [desc("id")], 3)
    assert_rows(top_df, [(999, 0, 1), (998, 0, 2), (997, 0, 3), (1, 1, 1), (0, 1, 2)])
    assert "Partial" in get_executed_plan(top_df)


@pytest.fixture(scope="module")
def grouped_values():
    rng = random.Random(0)
    return {
        "wide": [rng.randrange(-(10**8), 10**8) for _ in range(400)],
        "ties": [rng.choice([1, 2, 2, 5_000_000]) for _ in range(101)],
        "one": [42],
        None: [-1, 3_000_000],
    }


def create_values_df(spark, grouped_values):
    rows = [
        (key, value)
        for key, values in grouped_values.items()
        for value in [*values, None]
    ]
    return spark.createDataFrame([*rows, ("blank", None)], "key string, value bigint")


def test_percentiles_are_exact(spark, grouped_values):
    quantiles = {"low": 0.0, "p50": 0.5, "p90": 0.9, "high": 1.0}
    result_df = exact_percentiles(
        create_values_df(spark, grouped_values), ["key"], "value", quantiles
    )
    expected = [
        (
            key,
            len(values),
            statistics.mean(values),
            *np.quantile(values, list(quantiles.values())),
        )
        for key, values in grouped_values.items()
    ]
    assert_rows(result_df, expected)


@pytest.mark.parametrize("repeats", [True, False])
@pytest.mark.parametrize("values_per_band", [1, 10**12])
def test_order_statistics_are_independent_of_tuning_parameters(
    spark, grouped_values, values_per_band, repeats
):
    df = create_values_df(spark, grouped_values)
    positions = {"third": floor(col("n") / 3)}
    result_df = compute_order_statistics(
        df, ["key"], "value", positions, values_per_band, repeats
    )
    expected = [
        (key, sorted(values)[len(values) // 3])
        for key, values in grouped_values.items()
    ]
    assert_rows(result_df.select("key", "third"), expected)


def test_exact_median_preserves_decimal_precision_and_rejects_doubles(spark):
    rows = [("k", Decimal("0.01"), 1.0), ("k", Decimal("0.02"), 2.0)]
    df = spark.createDataFrame(rows, "key string, price decimal(10,2), ratio double")
    assert_rows(exact_median(df, ["key"], "price"), [("k", 2, Decimal("0.015"))])
    with pytest.raises(TypeError, match="ratio"):
        exact_median(df, ["key"], "ratio")


@pytest.mark.parametrize("seed", [0, 1])
def test_basket_operators_match_brute_force(spark, seed):
    rng = random.Random(seed)
    sizes = [150, 150, 70, *(rng.randint(1, 5) for _ in range(120))]
    basket_items = [
        (n, item)
        for n, size in enumerate(sizes)
        for item in rng.sample(range(300), size)
    ]
    baskets_df = multi_item_baskets(
        spark.createDataFrame(basket_items, "basket int, item int")
    )
    pair_counts = brute_force.count_pairs(basket_items)
    adjacency = brute_force.build_adjacency(pair_counts)
    repeated_pair_counts = {pair: n for pair, n in pair_counts.items() if n >= 2}
    spanning_components = brute_force.components(spanning_edges(baskets_df).collect())

    assert_rows(
        repeated_pairs(baskets_df),
        [(*pair, n) for pair, n in repeated_pair_counts.items()],
    )
    assert spanning_components == brute_force.components(repeated_pair_counts)
    assert_rows(
        count_cooccurring_items(baskets_df),
        [(item, len(neighbours)) for item, neighbours in adjacency.items()],
    )
    assert_rows(
        basket_pagerank(baskets_df, 3), brute_force.pagerank(adjacency, 3).items()
    )


def test_large_basket_avoids_pair_explosion(spark):
    size = 150_000
    bulk_df = spark.range(size).select(lit(0).alias("basket"), col("id").alias("item"))
    small_df = spark.createDataFrame(
        [(1, 5), (1, 6), (2, 5), (2, size)], bulk_df.schema
    )
    baskets_df = multi_item_baskets(bulk_df.union(small_df))
    assert_rows(repeated_pairs(baskets_df), [(5, 6, 2)])
    degree_counts_df = count_cooccurring_items(baskets_df).groupBy("n_partners").count()
    assert_rows(degree_counts_df, [(size - 1, size - 1), (size, 1), (1, 1)])


def test_spanning_edges_form_star_graph_for_repeated_bulk_order(spark):
    size = 50_000
    basket_items_df = spark.range(2 * size).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    assert_rows(
        spanning_edges(multi_item_baskets(basket_items_df)).groupBy("a").count(),
        [(0, size - 1)],
    )


def test_count_cooccurring_items_handles_overlapping_bulk_orders(spark):
    def create_basket_df(basket_id_expr, start, end):
        return spark.range(start, end).selectExpr(
            f"{basket_id_expr} AS basket", "id AS item"
        )

    bulk_df = (
        create_basket_df(-1, 0, 50_000)
        .union(create_basket_df(-2, 0, 50_000))
        .union(create_basket_df(-3, 25_000, 75_000))
    )
    two_item_df = create_basket_df("id % 50000", 0, 100_000)
    degree_counts_df = (
        count_cooccurring_items(multi_item_baskets(bulk_df.union(two_item_df)))
        .groupBy("n_partners")
        .count()
    )
    assert_rows(degree_counts_df, [(50_000, 50_000), (75_000, 25_000), (1, 25_000)])


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1100)]
    edges = [
        *chain,
        *star,
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (2001, 2000),
        (3000, 3000),
    ]
    components = defaultdict(set)
    for node, component_id in connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect():
        components[component_id].add(node)
    assert set(map(frozenset, components.values())) == brute_force.components(edges)
    assert all(component_id in nodes for component_id, nodes in components.items())


def test_radius_join_works_across_the_date_line_and_at_the_pole(spark):
    rng = random.Random(0)
    coordinates = [
        *(
            (rng.uniform(-1, 1), rng.choice([-1, 1]) * rng.uniform(179, 180))
            for _ in range(40)
        ),
        *((rng.uniform(89.2, 90), rng.uniform(-180, 180)) for _ in range(40)),
    ]
    points_df = spark.createDataFrame(
        enumerate(coordinates), "id int, at struct<lat: double, lng: double>"
    )
    joined_df = join_within_radius(
        points_df.toDF("a", "here"), "here", points_df.toDF("b", "there"), "there", 50
    )
    distances = [
        (a, b, brute_force.great_circle_km(point_a, point_b))
        for a, point_a in enumerate(coordinates)
        for b, point_b in enumerate(coordinates)
    ]
    assert_rows(
        joined_df.select("a", "b", "km"), [row for row in distances if row[2] <= 50]
    )
