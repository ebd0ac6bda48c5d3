"""Test non-SQL reports against brute-force references and SQL-defined reports on edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd

from cartlake.analytics import (
    baskets,
    buyers,
    delivery,
    estimates,
    geography,
    revenue,
    sellers,
)
from cartlake.quality.drift import measure_drift
from cartlake.quality.prices import price_outliers
from tests import brute_force
from tests.support import SQL, assert_rows, run_sql_definition, read_rows, run_sql


def day(offset):
    return date(2023, 1, 1) + timedelta(days=offset)


def noon_timestamp(offset):
    return None if offset is None else f"{day(offset)} 12:00:00"


def product_pairs(folder):
    return brute_force.count_pairs(
        row.values() for row in run_sql_definition(folder, "order_products")
    )


def test_copurchase_groups(spark, any_dir):
    edges = [pair for pair, n in product_pairs(any_dir).items() if n >= 2]
    products = {row["product_id"] for row in read_rows(any_dir, "order_items")} - {None}
    groups = brute_force.components(
        [*edges, *((product, product) for product in products)]
    )
    expected = [
        (product, min(group), len(group)) for group in groups for product in group
    ]
    assert_rows(baskets.product_copurchase_groups(spark, any_dir), expected)


def test_product_with_only_null_order_ids_forms_singleton_group(spark, source):
    folder = source(order_items=[(None, 1, product) for product in "abab"])
    assert_rows(
        baskets.product_copurchase_groups(spark, folder), [("a", "a", 1), ("b", "b", 1)]
    )


def test_basket_rank(spark, any_dir):
    adjacency = brute_force.build_adjacency(product_pairs(any_dir))
    scores = brute_force.pagerank(adjacency, 10)
    expected = [
        (product, len(adjacency[product]), score) for product, score in scores.items()
    ]
    assert_rows(baskets.product_basket_rank(spark, any_dir), expected)


def test_warehouse_locations(spark, any_dir):
    customer_counts = Counter(
        row["customer_zip_code_prefix"] for row in read_rows(any_dir, "customers")
    )
    locations = [
        row
        for row in run_sql_definition(any_dir, "zip_locations")
        if customer_counts[row["zip_prefix"]]
    ]
    locations.sort(
        key=lambda row: (-customer_counts[row["zip_prefix"]], row["zip_prefix"])
    )
    points = np.array([(row["lat"], row["lng"]) for row in locations])
    weights = np.array([customer_counts[row["zip_prefix"]] for row in locations])

    centroids = points[:8].copy()
    for _ in range(10):
        assignments = np.array(
            [((centroids - point) ** 2).sum(axis=1).argmin() for point in points]
        )
        for cluster in set(assignments):
            centroids[cluster] = np.average(
                points[assignments == cluster], 0, weights[assignments == cluster]
            )
    expected = [
        (n + 1, *centroid, weights[assignments == n].sum())
        for n, centroid in enumerate(centroids)
    ]
    assert_rows(geography.warehouse_locations(spark, any_dir), expected)


def test_warehouse_with_no_customers_keeps_its_location(spark, source):
    folder = source(
        customers=[("c1", None, "1"), ("c2", None, "2")],
        geolocation=[("1", 5, 6), ("2", 5, 6)],
    )
    assert_rows(
        geography.warehouse_locations(spark, folder), [(1, 5, 6, 2), (2, 5, 6, 0)]
    )


def test_adjusted_seller_scores(spark, any_dir):
    sql = f"""
        SELECT DISTINCT order_id, seller_id, product_id, review_score AS y
        FROM order_items JOIN ({SQL.statement("reviews_per_order")}) USING (order_id)
    """
    ratings = pd.DataFrame(
        run_sql(any_dir, sql), columns=["seller_id", "product_id", "y"]
    ).dropna()
    global_mean, seller_effect = ratings.y.mean(), 0

    def estimate_effect(key, other_effect):
        residuals = (ratings.y - global_mean - other_effect).groupby(ratings[key])
        return residuals.transform("sum") / (residuals.transform("size") + 5)

    for _ in range(10):
        seller_effect = estimate_effect(
            "seller_id", estimate_effect("product_id", seller_effect)
        )
    expected = [
        (seller, len(rows), rows.y.mean(), global_mean + seller_effect[rows.index[0]])
        for seller, rows in ratings.groupby("seller_id")
    ]
    assert_rows(sellers.seller_adjusted_score(spark, any_dir), expected)


def test_approx_distinct_buyers_are_within_three_percent(spark, any_dir):
    sql = f"""
        SELECT
            customer_state, date_trunc('month', order_purchase_timestamp)::DATE, customer_unique_id
        FROM ({SQL.statement("orders_clean")}) JOIN customers USING (customer_id)
        WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
    """
    buyers_by_group = defaultdict(set)
    for state, month, buyer in map(dict.values, run_sql(any_dir, sql)):
        for key in (
            ("month", state, month),
            ("state", state, None),
            ("total", None, None),
        ):
            buyers_by_group[key].add(buyer)
    actual = estimates.approx_distinct_buyers(spark, any_dir).collect()
    assert Counter(row[:3] for row in actual) == Counter(buyers_by_group.keys())
    for row in actual:
        assert math.isclose(
            row.n_buyers, len(buyers_by_group[row[:3]]), rel_tol=0.03, abs_tol=2
        )


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, any_dir):
    values = defaultdict(list)
    for row in run_sql_definition(any_dir, "silver_orders_enriched"):
        for metric in ("payment_value", "delivery_delay_days"):
            if row["order_status"] == "delivered" and row[metric] is not None:
                values[row["customer_state"], metric].append(float(row[metric]))
    actual = estimates.approx_order_percentiles(spark, any_dir).collect()
    assert {row[:2]: row.n for row in actual} == {
        key: len(group) for key, group in values.items()
    }
    for row in actual:
        sorted_values = sorted(values[row[:2]])
        for p, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            low = math.floor((p - 0.005) * row.n) - 1
            high = math.ceil((p + 0.005) * row.n)
            assert (
                sorted_values[max(low, 0)]
                <= estimate
                <= sorted_values[min(high, row.n - 1)]
            )


def assert_heavy_hitters(spark, folder):
    actual = estimates.approx_heavy_sellers_products(spark, folder).collect()
    for kind in ("seller", "product"):
        exact_counts = Counter(
            row[f"{kind}_id"] for row in read_rows(folder, "order_items")
        )
        del exact_counts[None]
        error_bound = exact_counts.total() / 1000
        approx_counts = {row.id: row.n_units for row in actual if row.kind == kind}
        assert {
            key for key, n in exact_counts.items() if n >= 2 * error_bound
        } <= approx_counts.keys()
        assert all(
            abs(n - exact_counts[key]) <= error_bound <= exact_counts[key]
            for key, n in approx_counts.items()
        )


def test_seller_and_product_heavy_hitters(spark, any_dir):
    assert_heavy_hitters(spark, any_dir)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, source):
    product_ids = ["heavy"] * 121 + ["light"] * 59 + [f"rare{n}" for n in range(60_000)]
    assert_heavy_hitters(
        spark,
        source(order_items=[("o", 1, product_id, None) for product_id in product_ids]),
    )


def test_peak_requires_28_prior_days_and_more_than_twice_their_mean(spark, source):
    sales = {0: 14, 27: 14, 28: 2, 29: 1.15}
    folder = source(
        shop_orders=[(f"o{n}", None, "delivered", noon_timestamp(n)) for n in sales],
        order_payments=[(f"o{n}", 1, None, 1, value) for n, value in sales.items()],
    )
    trend = revenue.daily_revenue_trend(spark, folder)
    assert trend.count() == 30
    assert_rows(trend.where("is_peak"), [(day(29), 1.15, 1, 17.15 / 7, True)])


def test_backlog_boundaries(spark, source):
    timelines = {"late": (0, 3, 1), "same_day": (1, 1, 0), "lost": (2, None, 0)}
    timelines["last"] = (4, 9, None)
    folder = source(
        shop_orders=[
            (
                order_id,
                None,
                None,
                noon_timestamp(purchase_day),
                None,
                None,
                noon_timestamp(delivery_day),
                noon_timestamp(estimated_day),
            )
            for order_id, (
                purchase_day,
                delivery_day,
                estimated_day,
            ) in timelines.items()
        ]
    )
    daily_counts = [(1, 0), (1, 0), (2, 2), (1, 1), (2, 1)]
    expected = [(day(n), *counts) for n, counts in enumerate(daily_counts)]
    assert_rows(delivery.open_orders_by_day(spark, folder), expected)


def test_trailing_window_is_90_days_long(spark, source):
    scores = {0: 1, 89: 3, 90: 5}
    folder = source(
        order_items=[("o", 1, "p", "s")] * 2,
        order_reviews=[
            ("r", "o", scores[n], None, None, None, noon_timestamp(n)) for n in scores
        ],
    )
    expected = [
        ("s", day(0), 1, 1, 1.0),
        ("s", day(89), 1, 2, 2.0),
        ("s", day(90), 1, 2, 4.0),
    ]
    assert_rows(sellers.seller_trailing_score(spark, folder), expected)


def test_tied_buyers_get_equal_rfm_scores(spark, source):
    spend = {"a": 1, "b": 2, "c": 2, "d": 2, "e": 3}
    folder = source(
        shop_orders=[
            (name, name, "delivered", noon_timestamp(n)) for n, name in enumerate(spend)
        ],
        customers=[(name, name) for name in spend],
        order_payments=[(name, 1, None, 1, value) for name, value in spend.items()],
    )
    rfm_scores = buyers.buyer_rfm_scores(spark, folder).select(
        "r_score", "f_score", "m_score"
    )
    assert_rows(rfm_scores, [(1, 1, 1), (2, 1, 2), (3, 1, 2), (4, 1, 2), (5, 1, 5)])


def test_price_at_exactly_three_times_median_is_not_an_outlier(spark, source):
    prices = [0.09, 0.1, 0.3, 0.3, 0.3, 0.9, 0.91]
    folder = source(order_items=[("o", 1, "p", "s", None, price) for price in prices])
    assert_rows(price_outliers(spark, folder).select("price"), [(0.09,), (0.91,)])


def test_payment_allocation_is_exact_to_the_cent(spark, source):
    folder = source(
        shop_orders=[(name, None, "delivered") for name in ("thirds", "unbilled")],
        order_payments=[("thirds", 1, None, 1, 100), ("unbilled", 1, None, 1, 7)],
        order_items=[("thirds", 1, name, None, None, 4, 1) for name in "abc"],
        products=[(name, name) for name in "abc"],
        product_category_name_translation=[(name, name) for name in "abc"],
    )
    expected = [
        ("a", 1, 5, 33.33),
        ("b", 1, 5, 33.33),
        ("c", 1, 5, 33.34),
        (None, 1, 0, 7),
    ]
    assert_rows(revenue.paid_revenue_by_category(spark, folder), expected)


def test_delivery_curve_right_censors_open_orders(spark, source):
    timelines = {
        "quick": (0, 2),
        "slow": (0, 10),
        "stuck": (0, None),
        "recent": (7, None),
    }
    folder = source(
        shop_orders=[
            (
                order_id,
                None,
                None,
                noon_timestamp(purchase_day),
                None,
                None,
                noon_timestamp(delivery_day),
            )
            for order_id, (purchase_day, delivery_day) in timelines.items()
        ]
    )
    expected = [(None, 2, 1, 4, 1 - 3 / 4), (None, 10, 1, 2, 1 - 3 / 4 * 1 / 2)]
    assert_rows(delivery.delivery_time_curve(spark, folder), expected)


def test_sellers_churn_in_month_without_sales_and_can_reactivate(spark, source):
    sales = [("a", 0), ("b", 0), ("a", 35), ("a", 95), ("c", 95)]
    folder = source(
        shop_orders=[(str(n), None, None, noon_timestamp(n)) for _, n in sales],
        order_items=[(str(n), 1, None, seller) for seller, n in sales],
    )
    counts = [(2, 2, 0, 0, 0), (1, 0, 1, 0, 1), (0, 0, 0, 0, 1), (2, 1, 0, 1, 0)]
    expected = [
        (date(2023, month, 1), *row) for month, row in enumerate(counts, start=1)
    ]
    assert_rows(sellers.seller_activity_by_month(spark, folder), expected)


def test_repurchase_counts_only_within_window_after_first_delivery(spark, source):
    purchases = {
        "in_time": [0, 95],
        "too_soon": [0, 5],
        "too_late": [0, 96],
        "too_new": [2],
    }
    folder = source(
        shop_orders=[
            (
                f"{buyer}{n}",
                buyer,
                "delivered",
                noon_timestamp(n),
                None,
                None,
                noon_timestamp(n + 5),
                noon_timestamp(n + 5),
            )
            for buyer, days in purchases.items()
            for n in days
        ],
        customers=[(buyer, buyer) for buyer in purchases],
    )
    assert_rows(
        buyers.repurchase_by_first_delivery(spark, folder), [("on_time", 3, 1, 1 / 3)]
    )


def test_drift_compares_only_consecutive_months(spark):
    values_by_month = {1: ["a", "a", "b", "b"], 2: ["a", None], 4: ["z"], 5: ["z", "z"]}
    rows = [
        ("kind", date(2023, month, 1), value)
        for month in values_by_month
        for value in values_by_month[month]
    ]
    values_df = spark.createDataFrame(
        rows, "column_name string, purchase_month date, value string"
    )
    expected = [
        (date(2023, 2, 1), 2, 0.5, None, 0.5),
        (date(2023, 5, 1), 2, 0.0, "z", 0.0),
    ]
    assert_rows(measure_drift(values_df).drop("column_name"), expected)
