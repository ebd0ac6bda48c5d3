"""Tests for batch job quality gates, reruns and failure recovery."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from cartlake.errors import (
    EmptyTableError,
    SchemaMismatchError,
    StaleBatchError,
)
from cartlake.plans import backfill
from cartlake.plans.merge import get_current_orders_table, merge_orders
from cartlake.plans.quarantine import quarantine_order_items, quarantine_orders
from cartlake.plans.refresh import refresh
from cartlake.quality.gates import check_source_tables
from cartlake.quality.profile import quality_column_profile
from cartlake.schemas import (
    CATEGORY_REVENUE,
    GOLD,
    REGION_REVENUE,
    SOURCE,
    TEXT,
    columns,
)
from cartlake.session import create_small_df
from cartlake.sources.parquet import ParquetFolder
from cartlake.tables.gold import union_gold_tables
from tests.support import assert_rows, run_sql_definition, read_rows, write_table

ORDER_INPUTS = ("shop_orders", "customers", "order_payments", "order_reviews")


def write_csv(directory, table, value="1"):
    column_names = SOURCE[table].names
    (directory / f"{table}.csv").write_text(
        f"{','.join(column_names)}\n{','.join([value] * len(column_names))}\n"
    )


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def test_source_check_reports_all_missing_or_empty_tables(spark, tmp_path):
    for table in SOURCE.keys() - {"sellers"}:
        write_table(
            tmp_path / f"{table}.parquet",
            table,
            [] if table == "products" else [(None,)],
        )
    report_df = check_source_tables(spark, str(tmp_path))
    assert_rows(
        report_df.filter("not ok"), [("sellers", 0, False), ("products", 0, False)]
    )
    with pytest.raises(EmptyTableError, match="sellers, products"):
        check_source_tables(spark, str(tmp_path), strict=True)


def test_publish_keeps_existing_table_on_empty_result_or_schema_mismatch(spark, lake):
    valid_df = create_small_df(spark, [("AA", 1.0, 1, 1.0)], GOLD[REGION_REVENUE])
    empty_categories_df = create_small_df(spark, [], GOLD[CATEGORY_REVENUE])
    assert lake.gold.publish({REGION_REVENUE: valid_df}) == {REGION_REVENUE: 1}
    with pytest.raises(EmptyTableError, match=REGION_REVENUE):
        lake.gold.publish({REGION_REVENUE: valid_df.filter("total_ca > 1")})
    with pytest.raises(SchemaMismatchError, match="total_ca"):
        lake.gold.publish(
            {REGION_REVENUE: valid_df.withColumn("total_ca", lit("much"))}
        )
    with pytest.raises(EmptyTableError, match=CATEGORY_REVENUE):
        lake.gold.publish(
            {
                REGION_REVENUE: valid_df.union(valid_df),
                CATEGORY_REVENUE: empty_categories_df,
            }
        )
    assert_rows(lake.gold.read(REGION_REVENUE), valid_df.collect())


def test_refresh_aborts_without_retry_when_source_check_fails(
    spark, empty_dir, lake, caplog
):
    with pytest.raises(EmptyTableError):
        refresh(ParquetFolder(spark, empty_dir), lake, retry_after=0)
    assert not get_file_mtimes(lake.root) and "retried" not in caplog.text


def test_refresh_retries_failed_stage_once(spark, messy_dir, lake, monkeypatch):
    flaky_stage = Mock(side_effect=[OSError, {}])
    failing_stage = Mock(side_effect=OSError("lost"))
    monkeypatch.setattr("cartlake.plans.refresh.copy_to_bronze", flaky_stage)
    monkeypatch.setattr("cartlake.plans.refresh.publish_silver", failing_stage)
    with pytest.raises(OSError, match="lost"):
        refresh(ParquetFolder(spark, messy_dir), lake, retry_after=0)
    assert (flaky_stage.call_count, failing_stage.call_count) == (2, 2)


@pytest.mark.parametrize(
    ("job", "table"),
    [(quarantine_orders, "shop_orders"), (quarantine_order_items, "order_items")],
)
def test_valid_and_quarantined_rows_reconcile_with_input(
    spark, messy_dir, lake, job, table
):
    quarantined_df = job(spark, messy_dir, lake.root).select(SOURCE[table].names)
    assert_rows(
        quarantined_df.union(lake.silver.read(f"{table}_valid")),
        read_rows(messy_dir, table),
    )


def test_merge_orders_handles_out_of_order_batches(spark, messy_dir, lake):
    rows = [tuple(row.values()) for row in read_rows(messy_dir, "shop_orders")]
    for batch_id, batch_rows in enumerate(
        [rows[100:], rows[:100], rows[::-1]], start=1
    ):
        merge_orders(
            lake, create_small_df(spark, batch_rows, SOURCE["shop_orders"]), batch_id
        )
    merged_df = get_current_orders_table(lake).read()
    assert_rows(
        merged_df.drop("inserted_in", "changed_in"),
        run_sql_definition(messy_dir, "orders_current"),
    )
    assert_rows(
        merged_df.select("inserted_in", "changed_in").distinct(),
        [(1, 1), (1, 2), (2, 2)],
    )


def test_merge_orders_rejects_reused_batch_id_without_data_loss(spark, lake):
    def create_order_df(order_id):
        return create_small_df(spark, [(order_id, *[None] * 7)], SOURCE["shop_orders"])

    merge_orders(lake, create_order_df("first"), 1)
    with pytest.raises(StaleBatchError):
        merge_orders(lake, create_order_df("other"), 1)
    assert_rows(get_current_orders_table(lake).read().select("order_id"), [("first",)])


def test_rebuild_month_overwrites_only_target_partition(spark, messy_dir, lake):
    orders, customers, payments, reviews = map(
        ParquetFolder(spark, messy_dir).read, ORDER_INPUTS
    )
    is_november = col("purchase_month").eqNullSafe(date(2023, 11, 1))

    def get_other_partition_mtimes():
        mtimes = get_file_mtimes(lake.root)
        return {
            path: mtime for path, mtime in mtimes.items() if "2023-11" not in str(path)
        }

    backfill.write_all_months(lake, orders, customers, payments, reviews)
    expected_totals = backfill.monthly_totals(lake).filter(is_november).collect()
    backfill.write_all_months(
        lake, orders, customers, payments, reviews.filter("false")
    )
    mtimes_before = get_other_partition_mtimes()
    for _ in range(2):
        backfill.rebuild_month(
            lake, date(2023, 11, 15), orders, customers, payments, reviews
        )
        assert_rows(
            backfill.monthly_totals(lake).filter("n_reviewed > 0"), expected_totals
        )

    backfill.rebuild_month(
        lake, date(2023, 11, 1), orders.limit(0), customers, payments, reviews
    )
    assert backfill.read_months(lake).filter(is_november).isEmpty()
    assert expected_totals and get_other_partition_mtimes() == mtimes_before
