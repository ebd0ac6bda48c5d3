"""Test silver, gold and dashboard business rules on small inputs with known results."""

from datetime import date, datetime

import pytest

from cartlake.tables import addresses, dashboard, entities, gold, silver
from tests.support import assert_rows, get_executed_plan


def make_order(
    order_id, customer="c1", status="delivered", delivered=None, promised=None
):
    return (
        order_id,
        customer,
        status,
        "2023-01-01 08:00:00",
        None,
        None,
        delivered,
        promised,
    )


def make_customer(customer_id, state):
    return {"customer_id": customer_id, "customer_state": state}


def make_payment(order_id, value):
    return (order_id, 1, "boleto", 1, value)


def item(order_id, product="p1", seller="s1", price=10):
    return (order_id, 1, product, seller, None, price, 1)


def make_review(order_id, score, answered_at=None):
    return ("r", order_id, score, None, None, None, answered_at)


def test_delay_counts_calendar_days(spark, source):
    source_dir = source(
        shop_orders=[
            make_order(
                "late", delivered="2023-01-06 00:01:00", promised="2023-01-05 23:59:00"
            ),
            make_order(
                "early", delivered="2023-01-02 10:00:00", promised="2023-01-05 00:00:00"
            ),
            make_order(
                "unpromised", delivered="2023-01-02 10:00:00", promised="2023-01-05"
            ),
            make_order(None),
        ]
    )
    delays_df = silver.orders_clean(spark, source_dir).select(
        "order_id", "delivery_delay_days"
    )
    assert_rows(delays_df, [("late", 1), ("early", -3), ("unpromised", None)])


def test_payment_type_comes_from_first_payment(spark, source):
    source_dir = source(
        order_payments=[
            ("tie", 1, "voucher", 1, 5),
            ("tie", 1, "credit_card", 1, 7.5),
            ("tie", None, "boleto", 1, None),
            ("untyped", 1, None, 1, None),
            ("untyped", 2, "boleto", 1, None),
        ]
    )
    expected = [("tie", 3, 12.5, "credit_card"), ("untyped", 2, None, None)]
    assert_rows(silver.payments_per_order(spark, source_dir), expected)


def test_latest_score_ignores_nulls_and_breaks_ties_by_lowest_score(spark, source):
    source_dir = source(
        order_reviews=[
            make_review("o1", 5, "2023-01-02 00:00:00"),
            make_review("o1", 3, "2023-1-2 0:0:0"),
            make_review("o1", 1, "never"),
            make_review("o1", None, "2023-09-09 00:00:00"),
            make_review("o2", None),
        ]
    )
    assert_rows(
        silver.reviews_per_order(spark, source_dir),
        [("o1", 4, 3.0, 3), ("o2", 1, None, None)],
    )


def test_orders_current_selects_version_with_most_non_null_dates(spark, source):
    delivered_at = "2023-01-04 12:00:00"
    versions = [
        make_order("o1", "c2", delivered=delivered_at),
        make_order("o1", "c1", "created"),
    ]
    current_df = entities.orders_current(spark, source(shop_orders=versions))
    assert_rows(
        current_df.select(
            "customer_id", "order_status", "order_delivered_customer_date"
        ),
        [("c2", "delivered", datetime(2023, 1, 4, 12))],
    )


def test_region_revenue_sums_duplicates_but_counts_distinct_orders(spark, source):
    source_dir = source(
        shop_orders=[
            *(
                make_order("twice"),
                make_order("twice"),
                make_order("once"),
                make_order("unpaid"),
            ),
            *(
                make_order("stranger", customer="unknown"),
                make_order("misspelt", status="Delivered"),
            ),
        ],
        customers=[make_customer("c1", "AA")],
        order_payments=[
            *(
                make_payment("twice", 4),
                make_payment("twice", 6),
                make_payment("once", 5),
            ),
            *(
                make_payment("unpaid", None),
                make_payment("stranger", 7),
                make_payment("misspelt", 99),
            ),
        ],
    )
    expected = [("AA", 25.0, 2, 8.33), (None, 7.0, 1, 7.0)]
    assert_rows(gold.gold_revenue_by_region(spark, source_dir), expected)


def test_duplicate_orders_customers_and_items_are_weighted_without_join_fanout(
    spark, source
):
    n = 50_000
    source_dir = source(
        shop_orders=[make_order("o1")] * n,
        customers=[make_customer("c1", "AA")] * n,
        order_items=[item("o1")] * n,
        order_payments=[make_payment("o1", 2)],
        order_reviews=[make_review("o1", 4)],
    )
    assert_rows(
        gold.gold_revenue_by_region(spark, source_dir), [("AA", 2.0 * n**2, 1, 2.0)]
    )
    assert_rows(
        gold.gold_seller_satisfaction(spark, source_dir), [("s1", None, 4.0, n**3, 1)]
    )


def test_address_history_starts_new_version_when_zip_prefix_changes(spark, source):
    address_by_time = {
        "1 9": ("1", "Porto"),
        "2 9": ("9", "Faro"),
        "2 10": ("1", "PORTO"),
    }
    address_by_time |= {
        "5 9": ("2", "Lima"),
        "7 9": (None, "Lima"),
        "8 9": ("1", "porto"),
    }
    source_dir = source(
        shop_orders=[
            (day_hour, day_hour, None, f"2023-1-{day_hour}:0:0")
            for day_hour in address_by_time
        ],
        customers=[
            (day_hour, "buyer", *address)
            for day_hour, address in address_by_time.items()
        ],
    )
    jan_1, jan_5, jan_8 = (date(2023, 1, day) for day in (1, 5, 8))
    expected = [
        ("buyer", 1, "1", "Porto", None, jan_1, jan_5),
        ("buyer", 2, "2", "Lima", None, jan_5, jan_8),
        ("buyer", 3, "1", "porto", None, jan_8, None),
    ]
    assert_rows(addresses.buyer_address_history(spark, source_dir), expected)


def test_category_revenue_excludes_untranslated_categories(spark, source):
    source_dir = source(
        shop_orders=[make_order("o1"), make_order("o2", status="canceled")],
        order_items=[
            item("o1", product) for product in ("p1", "p1", "p2", "p3", "p4", None)
        ]
        + [item("o2")],
        products=[("p1", "casa"), ("p2", "CASA"), ("p3", None), (None, "casa")],
        product_category_name_translation=[("casa", "house"), ("casa", "home")],
    )
    assert_rows(gold.gold_revenue_by_category(spark, source_dir), [("home", 20.0, 2)])


def test_seller_score_is_weighted_by_units_and_includes_all_statuses(spark, source):
    source_dir = source(
        shop_orders=[
            make_order("o1"),
            make_order("o2", status="canceled"),
            make_order("o3"),
        ],
        order_items=[
            *[item("o1")] * 3,
            item("o2"),
            item("o3"),
            item("o2", seller="unknown"),
        ],
        order_reviews=[
            make_review("o1", 4),
            make_review("o1", 5),
            make_review("o2", 1),
            make_review("o3", None),
        ],
        sellers=[("s1", None, None, "AA")],
    )
    expected = [("s1", "AA", 3.63, 4, 2), ("unknown", None, 1.0, 1, 1)]
    assert_rows(gold.gold_seller_satisfaction(spark, source_dir), expected)


def test_kpi_overview_returns_defaults_for_empty_input(spark, empty_dir):
    expected = [(0.0, 0, 0.0, 0.0, 0.0, "N/A", "N/A")]
    assert_rows(dashboard.dashboard_kpi_overview(spark, empty_dir), expected)


def test_revenue_ranking_breaks_ties_by_state_with_nulls_last(spark, source):
    source_dir = source(
        shop_orders=[make_order(key, customer=key) for key in "xyz"],
        customers=[
            make_customer("x", None),
            make_customer("y", "BB"),
            make_customer("z", "AA"),
        ],
        order_payments=[make_payment(key, 10) for key in "xyz"],
    )
    ranking_df = dashboard.dashboard_revenue_by_region(spark, source_dir)
    assert_rows(
        ranking_df.select("rank_no", "customer_state"),
        [(1, "AA"), (2, "BB"), (3, None)],
    )


@pytest.mark.parametrize(
    "top", [dashboard.dashboard_top_categories, dashboard.dashboard_top_sellers]
)
def test_top_n_requires_n_between_5_and_20(spark, sample_dir, top):
    assert_rows(
        top(spark, sample_dir, n=20).select("rank_no"), [(n,) for n in range(1, 21)]
    )
    for n in (4, 21):
        with pytest.raises(ValueError, match="from 5 to 20"):
            top(spark, sample_dir, n=n)


def test_region_revenue_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_executed_plan(gold.gold_revenue_by_region(spark, sample_dir))
    assert "EqualTo(order_status,delivered)" in plan
    assert (
        "ReadSchema: struct<order_id:string,customer_id:string,order_status:string>"
        in plan
    )
    assert "ReadSchema: struct<order_id:string,payment_value:decimal(10,2)>" in plan
    assert "regexp_extract" not in plan
