"""Test that streaming results match batch results across restarts and micro-batch replays."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cartlake.plans.lake import Lake
from cartlake.sources.keyed_table import KeyedTable
from cartlake.streaming import alerts, ingest, totals
from cartlake.streaming.combiners import pre_aggregate
from cartlake.streaming.runtime import read_source_stream
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    SQL,
    assert_rows,
    run_sql_definition,
    get_executed_plan,
    read_rows,
    run_sql,
    settings,
    write_table,
)


@pytest.fixture
def lake(spark, tmp_path, messy_dir):
    return Lake.at(spark, str(tmp_path / "lake"), bronze_dir=messy_dir)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


class Inbox:
    """Writes input files for a streaming source that reads one file per micro-batch."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.n_files = 0

    def drop(self, table, *batches):
        for rows in batches:
            self.n_files += 1
            write_table(self.folder / table / f"{self.n_files}.parquet", table, rows)
        return read_source_stream(
            self.spark, str(self.folder / table), table, files_per_batch=1
        )


def run_with_restart(job, lake, inbox, source_dir, *tables):
    batches = {
        table: [read_rows(source_dir, table)[i::3] for i in range(3)]
        for table in tables
    }
    job(
        lake, *(inbox.drop(table, *batches[table][:2]) for table in tables)
    ).awaitTermination()
    job(
        lake, *(inbox.drop(table, batches[table][2]) for table in tables)
    ).awaitTermination()


def test_order_items_are_appended_to_bronze_once_without_modifying_input_dir(
    lake, inbox, messy_dir
):
    inputs_before = set(Path(messy_dir).iterdir())
    run_with_restart(ingest.append_order_items, lake, inbox, messy_dir, "order_items")
    assert_rows(
        lake.bronze.read("live_order_items"), read_rows(messy_dir, "order_items")
    )
    assert set(Path(messy_dir).iterdir()) == inputs_before


def test_pre_aggregate_combines_duplicates_within_each_partition(spark):
    df = spark.range(0, 600, numPartitions=2).selectExpr(
        "nullif(id % 2, 0) AS key", "1L AS n"
    )
    assert_rows(pre_aggregate(df), [(None, 1), (1, 1)] * 2)
    assert_rows(pre_aggregate(df, summed="n"), [(None, 150), (1, 150)] * 2)


def test_reviews_are_deduplicated_across_batches(lake, inbox, messy_dir):
    run_with_restart(ingest.append_new_reviews, lake, inbox, messy_dir, "order_reviews")
    expected = {
        (row["review_id"], row["order_id"], row["review_score"], row["answered_at"])
        for row in run_sql_definition(messy_dir, "dated_reviews")
        if row["review_id"] and row["order_id"]
    }
    assert_rows(lake.silver.read("live_reviews"), expected)


def test_daily_orders_count_each_order_once(lake, inbox, messy_dir):
    run_with_restart(totals.track_daily_orders, lake, inbox, messy_dir, "shop_orders")
    sql = f"""
        SELECT order_purchase_timestamp::DATE AS purchase_day, customer_state,
            count(DISTINCT order_id) AS n_orders
        FROM ({SQL.statement("orders_clean")})
        LEFT JOIN ({SQL.statement("customer_profiles")}) USING (customer_id)
        WHERE purchase_day IS NOT NULL
        GROUP BY ALL
    """
    assert_rows(totals.get_daily_orders_table(lake).read(), run_sql(messy_dir, sql))


@pytest.mark.parametrize(
    ("job", "feed", "stored", "definition"),
    [
        (
            totals.track_region_revenue,
            "order_payments",
            totals.region_revenue_table,
            "gold_revenue_by_region",
        ),
        (
            totals.track_seller_scores,
            "order_reviews",
            totals.seller_scores_table,
            "gold_seller_satisfaction",
        ),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    lake, inbox, messy_dir, monkeypatch, job, feed, stored, definition
):
    rows = read_rows(messy_dir, feed)
    original_upsert = KeyedTable.upsert

    def upsert_then_crash(table, changes_df, batch):
        original_upsert(table, changes_df, batch)
        if batch == 1 and table.path == stored(lake).path:
            raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_crash)
        job(lake, inbox.drop(feed, rows[0::3], rows[1::3])).awaitTermination()
    job(lake, inbox.drop(feed, rows[2::3], [])).awaitTermination()
    assert_rows(stored(lake).read(), run_sql_definition(messy_dir, definition))


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (totals.track_daily_orders, "shop_orders"),
        (totals.track_region_revenue, "order_payments"),
        (totals.track_seller_scores, "order_reviews"),
        (alerts.watch_overdue_orders, "shop_orders"),
    ],
)
def test_single_row_batch_reads_and_writes_only_affected_keys(
    spark, tmp_path, inbox, sample_dir, monkeypatch, job, feed
):
    lake = Lake.at(spark, str(tmp_path / "lake"), bronze_dir=sample_dir)
    late_row, *initial_rows = read_rows(sample_dir, feed)
    original_upsert = KeyedTable.upsert
    row_counts = []
    pushed_filters = []

    def spy_upsert(table, changes_df, batch, **options):
        if batch == 1:
            row_counts.append(changes_df.count())
            pushed_filters.extend(
                re.findall("PushedFilters: .*", get_executed_plan(changes_df))
            )
        original_upsert(table, changes_df, batch, **options)

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    with settings(
        spark, CLUSTER_LIKE_SETTINGS | {"spark.sql.maxMetadataStringLength": 1_000}
    ):
        job(lake, inbox.drop(feed, initial_rows)).awaitTermination()
        job(lake, inbox.drop(feed, [late_row])).awaitTermination()
    assert 0 < max(row_counts) <= 3
    key_filter_pattern = re.compile(
        r"(EqualTo|In)\((\w+_id|purchase_day|customer_state),"
    )
    assert [
        filters for filters in pushed_filters if not key_filter_pattern.search(filters)
    ] == []


def test_late_complaints_join_matches_regardless_of_arrival_order(lake, inbox):
    def make_order(order_id, delivery_day):
        delivered_at = f"2023-03-{delivery_day} 09:00:00"
        estimated_at = "2023-03-10 00:00:00"
        return (
            order_id,
            None,
            None,
            "2023-03-01 12:00:00",
            None,
            None,
            delivered_at,
            estimated_at,
        )

    def make_review(review_id, order_id, score, answered_at="2023-03-20 00:00:00"):
        return (review_id, order_id, score, None, None, None, answered_at)

    def run_batch(orders, reviews):
        streams = inbox.drop("shop_orders", orders), inbox.drop(
            "order_reviews", reviews
        )
        alerts.alert_on_late_complaints(lake, *streams).awaitTermination()
        return lake.gold.read("live_late_complaints").select(
            "review_id", "delivery_delay_days"
        )

    assert_rows(
        run_batch(
            [make_order("a", 12), make_order("punctual", 10)],
            [make_review(None, "b", 1)] * 2,
        ),
        [],
    )
    reviews = [
        make_review("at_purchase", "a", 2, "2023-03-01 12:00:00"),
        make_review("too_early", "a", 2, "2023-03-01 11:59:59"),
        make_review("last_second", "a", 1, "2023-04-30 12:00:00"),
        make_review("too_late", "a", 1, "2023-04-30 12:00:01"),
        *(
            make_review("content", "a", 3),
            make_review("invalid", "a", 0),
            make_review("unfair", "punctual", 1),
        ),
        make_review(None, "b", 1),
    ]
    complaints_df = run_batch([make_order("a", 12), make_order("b", 15)], reviews)
    assert_rows(complaints_df, [("at_purchase", 2), ("last_second", 2), (None, 5)])


def test_overdue_orders_use_event_time_and_never_reopen_closed_orders(lake, inbox):
    def make_order(order_id, purchase_day, estimated_day, status=None):
        timestamps = [
            day and f"2023-01-{day} 10:00:00"
            for day in (purchase_day, None, None, None, estimated_day)
        ]
        return (order_id, None, status, *timestamps)

    def run_batch(*orders):
        alerts.watch_overdue_orders(
            lake, inbox.drop("shop_orders", orders)
        ).awaitTermination()
        return alerts.overdue_orders(lake)

    jan_5, jan_6 = date(2023, 1, 5), date(2023, 1, 6)
    no_estimate_order = make_order("c", 1, None)
    null_id_order = make_order(None, 30, 1)
    assert_rows(
        run_batch(
            make_order("a", 1, 5),
            make_order("b", 5, 6),
            no_estimate_order,
            null_id_order,
        ),
        [],
    )
    assert_rows(run_batch(make_order("d", 8, 20)), [("a", jan_5, 3), ("b", jan_6, 2)])
    assert_rows(run_batch(make_order("a", 1, 5, "canceled")), [("b", jan_6, 2)])
    assert_rows(run_batch(), [("b", jan_6, 2)])
    assert_rows(run_batch(make_order("a", 1, 5), make_order("b", 5, 8)), [])
