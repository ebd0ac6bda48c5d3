"""Tests for holdout accuracy on the largest sample and behaviour on messy, tiny and empty input."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import permutations
from random import Random

import numpy as np
import pandas as pd
import pytest

from cartlake.analytics.baskets import product_basket_rank
from cartlake.models import recommend
from cartlake.models.arrival import predict_delivery_days, predict_late_delivery
from cartlake.models.categories import predict_product_category
from cartlake.models.comments import (
    predict_low_review_from_text,
    review_complaint_topics,
)
from cartlake.models.demand import forecast_category_demand
from cartlake.models.freight import fit_tariff
from cartlake.models.recommend import recommend_products
from cartlake.models.segments import buyer_segments
from cartlake.schemas import DELIVERED_AT, SHIPPED_AT, ORDER_DATES, PURCHASED_AT, SOURCE
from tests.messy import generate_messy_tables
from tests.support import assert_rows, run_sql_definition, count_shuffled_rows

CUTOFF = datetime(2023, 7, 1)
BEFORE = "2023-01-01 00:00:00"
AFTER = "2023-08-01 00:00:00"


@pytest.fixture(scope="module")
def large_dir(data_dir):
    return str(data_dir / "sf0.1")


def table(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def area_under_roc(labels, scores):
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize(
    "model",
    [
        predict_late_delivery,
        predict_delivery_days,
        predict_low_review_from_text,
        predict_product_category,
        forecast_category_demand,
        recommend_products,
        buyer_segments,
        review_complaint_topics,
    ],
)
def test_models_handle_messy_and_empty_input(spark, messy_dir, empty_dir, model):
    messy_result_df = model(spark, messy_dir)
    empty_result_df = model(spark, empty_dir)
    assert table(messy_result_df).iloc[:, -1].notna().all()
    assert (
        empty_result_df.dtypes == messy_result_df.dtypes and empty_result_df.isEmpty()
    )


def test_late_delivery_model_meets_auc_and_calibration_thresholds(spark, large_dir):
    result = table(predict_late_delivery(spark, large_dir))
    assert area_under_roc(result.is_late, result.late_probability) > 0.8
    assert result.late_probability.mean() == pytest.approx(
        result.is_late.mean(), rel=0.25
    )


def test_delivery_days_model_beats_median_baseline(spark, large_dir):
    result = table(predict_delivery_days(spark, large_dir))
    baseline_mae = (result.actual_days - result.actual_days.median()).abs().mean()
    assert (
        result.actual_days - result.predicted_days
    ).abs().mean() < 0.8 * baseline_mae


def test_delivery_days_model_does_not_leak_post_purchase_data(spark, messy_dir, source):
    def predict_with_delay(delay):
        orders = []
        for row in run_sql_definition(messy_dir, "orders_current"):
            if row[PURCHASED_AT] and row[PURCHASED_AT] >= CUTOFF:
                row |= {
                    name: row[name] + delay
                    for name in (SHIPPED_AT, DELIVERED_AT)
                    if row[name]
                }
            row |= {name: str(row[name]) for name in ORDER_DATES if row[name]}
            orders.append([row[name] for name in SOURCE["shop_orders"].names])
        source_dir = source(**generate_messy_tables(seed=1) | {"shop_orders": orders})
        return predict_delivery_days(spark, source_dir).drop("actual_days")

    baseline_rows = predict_with_delay(timedelta(0)).collect()
    assert len({row.predicted_days for row in baseline_rows}) > 10
    assert_rows(predict_with_delay(timedelta(days=40)), baseline_rows)


def test_delivery_models_fall_back_to_defaults_without_training_data(spark, source):
    delivered_at = "2023-08-09 00:00:00"
    estimated_at = "2023-08-06 00:00:00"
    source_dir = source(
        shop_orders=[
            ("o", None, "delivered", AFTER, None, None, delivered_at, estimated_at)
        ]
    )
    assert_rows(predict_delivery_days(spark, source_dir), [("o", 8, 5.0)])
    assert_rows(predict_late_delivery(spark, source_dir), [("o", True, 0.5)])


def test_low_review_model_meets_auc_threshold(spark, large_dir):
    result = table(predict_low_review_from_text(spark, large_dir))
    labelled = result.dropna(subset="is_low")
    assert len(labelled) < len(result) and result.low_probability.between(0, 1).all()
    assert area_under_roc(labelled.is_low, labelled.low_probability) > 0.9


def test_low_review_model_does_not_truncate_long_comments(spark, source):
    # The review comments are synthetic.
    padding = "... " * 10_000
    scores = {"broken": 1, "great": 5}
    train_rows = [
        (None, None, score, None, word, None, BEFORE) for word, score in scores.items()
    ]
    test_rows = [
        (word, None, None, None, padding + word, None, AFTER) for word in scores
    ]
    result = table(
        predict_low_review_from_text(
            spark, source(order_reviews=train_rows * 5 + test_rows)
        )
    )
    probabilities = result.set_index("review_id").low_probability
    assert probabilities["great"] < 0.2 and probabilities["broken"] > 0.8


def test_complaint_topics_separate_categories(spark, source):
    # The review comments are synthetic.
    reviews = {
        "vase": (1, "the parcel cracked chipped"),
        "cake": (2, "the parcel stale mouldy"),
    }
    reviews["book"] = (5, "the parcel lovely")
    source_dir = source(
        order_reviews=[
            (str(n), name, score, None, message)
            for name, (score, message) in reviews.items()
            for n in range(20)
        ],
        order_items=[(name, 1, name) for name in reviews],
        products=[(name, name) for name in reviews],
        product_category_name_translation=[(name, name) for name in reviews],
    )
    result = table(review_complaint_topics(spark, source_dir, n_topics=2, n_terms=2))
    assert result.groupby("category").weight.sum().to_dict() == pytest.approx(
        {"cake": 1, "vase": 1}
    )
    dominant_terms = (
        result[result.weight > 0.7].set_index("category").top_terms.str.split().map(set)
    )
    assert dominant_terms.to_dict() == {
        "vase": {"cracked", "chipped"},
        "cake": {"stale", "mouldy"},
    }


def test_complaint_topics_count_out_of_vocabulary_reviews(
    spark, sample_dir, source, monkeypatch
):
    result = table(review_complaint_topics(spark, sample_dir))
    assert set(result.groupby("topic_no").n_reviews.sum()) == {528}

    # The review comments are synthetic.
    complaints = [
        (1, "cracked chipped bent"),
        (1, "bent chipped cracked"),
        (2, "unheard"),
        (2, "?"),
    ]
    reviews = [
        (text, "o", score, None, text) for score, text in [*complaints, (5, "fine")]
    ]
    monkeypatch.setattr("cartlake.models.comments._TOPIC_COLUMNS", 2)
    result = table(
        review_complaint_topics(spark, source(order_reviews=reviews), n_topics=2)
    )
    assert set(result.n_reviews) == {4} and result.weight.sum() == pytest.approx(1)
    assert result[result.top_terms == "other"].weight.tolist() == [0.5]


def test_category_model_beats_majority_class_baseline(spark, large_dir):
    result = table(predict_product_category(spark, large_dir))
    labelled = result.dropna(subset="known_category")
    baseline_accuracy = labelled.known_category.value_counts(normalize=True).max()
    assert (
        result.product_id.is_unique
        and result.predicted_category.isin(labelled.known_category).all()
    )
    assert (
        labelled.known_category == labelled.predicted_category
    ).mean() > 4 * baseline_accuracy


def test_category_model_does_not_leak_target_label(spark, source):
    def predict(*products):
        translations = [(name, name) for name in "xy"]
        source_dir = source(
            products=products, product_category_name_translation=translations
        )
        return predict_product_category(spark, source_dir)

    assert_rows(
        predict(("a", "x", 1), ("b", "y", 900)), [("a", "x", "y"), ("b", "y", "x")]
    )
    assert_rows(
        predict(("a", "x", 1), ("c", None, -1)), [("a", "x", None), ("c", None, "x")]
    )


@pytest.mark.parametrize(
    ("points", "tariff"),
    [
        ([(1, 1), (2, 1), (1, 3), (5, 4)], (4.0, 2.0, 0.5)),
        ([(1, 3), (2, 6), (3, 9), (0.1, 0.3)], (None, None, None)),
        ([(0.1, 1), (0.1, 2), (0.1, 3)], (None, None, None)),
    ],
)
def test_fit_tariff_recovers_coefficients_unless_features_are_collinear(
    spark, points, tariff
):
    rows = [(float(kg), float(km), 4 + 2 * kg + 0.5 * km) for kg, km in points]
    units_df = spark.createDataFrame(rows, "kg double, hundred_km double, cost double")
    assert_rows(fit_tariff(units_df).drop("rmse"), [(len(points), *tariff)])


def test_forecast_extrapolates_trend_without_leaking_future_data(spark, source):
    monday = date(2023, 1, 2)
    units_by_week = {1: 2, 2: 4, 3: 50}
    source_dir = source(
        shop_orders=[
            (str(week), None, None, f"{monday + timedelta(weeks=week)} 00:00:00")
            for week in units_by_week
        ],
        order_items=[
            (str(week), 1, "p") for week, n in units_by_week.items() for _ in range(n)
        ],
        products=[("p", "casa")],
        product_category_name_translation=[("casa", "home")],
    )
    expected = [
        ("home", date(2023, 1, 23), 50, 6.0),
        ("home", date(2023, 1, 30), 0, 8.0),
    ]
    assert_rows(forecast_category_demand(spark, source_dir, monday, 3, 2), expected)


def test_forecast_for_sparse_category_follows_global_trend(spark, source):
    monday = date(2023, 1, 2)
    sale_weeks = {"steady": [0] * 20 + [1] * 19, "thin": [1]}
    source_dir = source(
        shop_orders=[
            (str(week), None, None, f"2023-01-{2 + 7 * week} 0:0:0") for week in (0, 1)
        ],
        order_items=[
            (str(week), 1, name) for name in sale_weeks for week in sale_weeks[name]
        ],
        products=[(name, name) for name in sale_weeks],
        product_category_name_translation=[(name, name) for name in sale_weeks],
    )
    result = table(forecast_category_demand(spark, source_dir, monday, 2, 1)).set_index(
        "category"
    )
    assert result.forecast_units.to_dict() == pytest.approx(
        {"steady": 19.5, "thin": 0.5}, rel=0.01
    )


def test_recommendations_skip_already_purchased_best_sellers(spark, source):
    purchases = {"most": "abcdeg", "nearly_all": "abcdefgh", "all": "abcdefghi"}
    source_dir = source(
        shop_orders=[(name, name, None, BEFORE) for name in purchases],
        customers=[(name, name) for name in purchases],
        order_items=[
            (name, 1, product) for name in purchases for product in purchases[name]
        ],
    )
    result_df = recommend_products(spark, source_dir, n=2)
    assert_rows(result_df, [("most", 1, "f"), ("most", 2, "h"), ("nearly_all", 1, "i")])


def write_orders_source(source, orders):
    """Write source tables with one order per (buyer, products) pair and return their directory."""
    return source(
        shop_orders=[
            (f"o{i}", buyer, None, BEFORE) for i, (buyer, _) in enumerate(orders)
        ],
        customers=[(buyer, buyer) for buyer in dict(orders)],
        order_items=[
            (f"o{i}", 1, item) for i, (_, items) in enumerate(orders) for item in items
        ],
    )


def test_recommendations_include_products_copurchased_with_best_sellers(spark, source):
    best_sellers = [f"hit{n}" for n in range(12)]
    orders = [(f"both{n}", [*best_sellers, "x", "y"]) for n in range(5)]
    orders += [(f"other{n}", ["decoy"]) for n in range(8)]
    orders += [(f"fan{n}", best_sellers) for n in range(4)] + [("asker", ["x"])]
    result_df = recommend_products(spark, write_orders_source(source, orders), n=13)
    assert_rows(
        result_df.where("customer_unique_id = 'asker' AND rank_no = 13"),
        [("asker", 13, "y")],
    )


def test_recommendations_match_brute_force_scoring(spark, source):
    rng = Random(1)
    catalogue = [f"p{n}" for n in range(400)]
    weights = [1 / (n + 1) for n in range(400)]
    baskets = [rng.choices(catalogue, weights, k=rng.randint(1, 9)) for _ in range(500)]
    baskets += [rng.sample(catalogue, size) for size in (64, 65, 70, 80, 90, 100, 120)]
    baskets += [[*catalogue[::40], *(f"q{n}" for n in range(250))]] * 2
    orders = [(f"b{rng.randrange(300)}", set(basket)) for basket in baskets]

    purchases = defaultdict(set)
    order_counts = Counter()
    pair_counts = defaultdict(Counter)
    for buyer, products in orders:
        purchases[buyer] |= products
        order_counts.update(products)
        for a, b in permutations(products, 2):
            pair_counts[a][b] += 1
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    total, expected = buyer_counts.total(), []
    for buyer, products in purchases.items():
        scores = {
            product: n_buyers / total for product, n_buyers in buyer_counts.items()
        }
        for a in sorted(products):
            for b, count in pair_counts[a].items():
                scores[b] += (count - 0.9) / (order_counts[a] + 20)
        ranked = sorted(
            (-round(scores[candidate], 12), candidate)
            for candidate in scores.keys() - products
        )
        expected += [
            (buyer, rank, candidate)
            for rank, (_, candidate) in enumerate(ranked[:10], 1)
        ]
    assert_rows(
        recommend_products(spark, write_orders_source(source, orders)), expected
    )


def test_recommendations_do_not_shuffle_every_buyer_candidate_pair(
    spark, source, monkeypatch
):
    catalogue = [f"p{n:02}" for n in range(30)]
    buyers = [f"b{n}" for n in range(3000)]
    purchases = {buyer: [catalogue[n % 30]] for n, buyer in enumerate(buyers)}
    original_scratch_table = recommend.scratch_table
    shuffled_row_counts = []

    def spy_scratch_table(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_scratch_table(df)

    monkeypatch.setattr(recommend, "scratch_table", spy_scratch_table)
    result_df = recommend_products(
        spark, write_orders_source(source, [*purchases.items(), ("all", catalogue)])
    )
    expected = [
        (buyer, rank, product)
        for buyer in buyers
        for rank, product in enumerate(
            sorted({*catalogue} - {*purchases[buyer]})[:10], 1
        )
    ]
    assert_rows(result_df, expected)
    assert max(shuffled_row_counts) < 10 * len(buyers)


def test_repeated_bulk_order_avoids_pair_explosion(spark, source):
    bulk_products = [f"p{n:05}" for n in range(50_000)]
    purchases = {
        "one": bulk_products,
        "two": bulk_products,
        "small": ["p00000", "p49999", "rare"],
    }
    source_dir = source(
        shop_orders=[(name, name, None, BEFORE) for name in purchases],
        customers=[(name, name) for name in purchases],
        order_items=[
            (name, 1, product) for name in purchases for product in purchases[name]
        ],
    )
    expected = [("one", 1, "rare"), ("two", 1, "rare")]
    expected += [("small", n, bulk_products[n]) for n in range(1, 11)]
    assert_rows(recommend_products(spark, source_dir), expected)
    degree_counts_df = product_basket_rank(spark, source_dir).groupBy("n_links").count()
    assert_rows(degree_counts_df, [(49_999, 49_998), (50_000, 2), (2, 1)])


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    result = table(buyer_segments(spark, sample_dir))
    log_features = np.log1p(
        result[["recency_days", "n_orders", "spend"]].astype(float).clip(lower=0)
    )
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled - scaled.groupby(result.segment).transform("mean")
    assert set(result.segment) == {1, 2, 3, 4, 5}
    assert (residuals**2).to_numpy().sum() < 0.4 * (scaled**2).to_numpy().sum()
