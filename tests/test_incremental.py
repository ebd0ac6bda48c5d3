"""Tests for snapshot change detection, incremental refresh and auditing of stored tables."""

from pathlib import Path

import pytest
from cartlake.plans.changes import filter_by_keys, diff_snapshots
from cartlake.schemas import SOURCE
from cartlake.sources.parquet import ParquetFolder
from cartlake.tables.gold import union_gold_tables
from tests.support import assert_rows, read_rows, settings, count_shuffled_rows

TRANSLATION_TABLE = "product_category_name_translation"
DAY = "2023-01-01 00:00:00"
IDS = "abcdefg"

INITIAL_SNAPSHOT = {
    "shop_orders": [(n, n, "delivered", DAY, None, None, DAY, DAY) for n in IDS],
    "order_items": [(n, 1, n, n, None, 10) for n in IDS],
    "order_payments": [(n, 1, "card", 1, 10) for n in IDS],
    "order_reviews": [("r", "c", 1), (None, "e", 2), ("kept", "g", 5)],
    "customers": [(n, n, None, None, n.upper()) for n in IDS],
    "sellers": [("g", None, None, "AA")],
    "products": [
        ("a", "casa"),
        ("b", "casa"),
        ("c", "som"),
        ("g", "casa"),
        (None, "casa"),
    ],
    "geolocation": [("01000",)],
    TRANSLATION_TABLE: [("casa", "home"), ("som", "audio")],
}
# Order a is deleted, b's customer changes state, a review is reassigned from c to d,
# e's review score is updated, and f gets a duplicate payment.
UPDATED_SNAPSHOT = INITIAL_SNAPSHOT | {
    "shop_orders": INITIAL_SNAPSHOT["shop_orders"][:0:-1],
    "customers": [*INITIAL_SNAPSHOT["customers"], ("b", "b", None, None, None)],
    "order_reviews": [("r", "d", 1), (None, "e", 3), ("kept", "g", 5)],
    "order_payments": [*INITIAL_SNAPSHOT["order_payments"], ("f", 1, "card", 1, 10)],
    "sellers": [("g", None, None, "BB")],
    "products": [("b", "som"), ("c", "som"), ("g", "casa"), (None, None)],
    TRANSLATION_TABLE: [("casa", "home"), ("som", "sound")],
}


def get_file_mtimes(lake):
    return {path: path.stat().st_mtime_ns for path in Path(lake.root).rglob("part-*")}


def test_diff_snapshots_detects_value_and_row_count_changes_and_ignores_row_order(
    spark, source, tmp_path
):
    unchanged = [("same", "x"), ("same", "y"), ("same", None)]
    before = [("gone",), ("blank", None), ("slip", "x"), ("twice",), (None, "x")]
    after = [
        ("new",),
        ("blank", ""),
        ("slip", None, "x"),
        ("twice",),
        ("twice",),
        (None, "X"),
    ]
    before, after = before + [("both", "x")] * 2, after + [("both", "y")] * 2
    snapshot_dirs = (
        source(shop_orders=rows)
        for rows in (before + unchanged, after + unchanged[::-1])
    )
    batch_path = str(tmp_path / "batch")
    changes_df = diff_snapshots(
        *(ParquetFolder(spark, path) for path in snapshot_dirs), batch_path
    )
    expected = [("gone", "removed", 1, 0), ("new", "inserted", 0, 1)]
    expected += [(key, "changed", 1, 1) for key in ("blank", "slip", None)]
    expected += [("twice", "changed", 1, 2), ("both", "changed", 2, 2)]
    assert_rows(changes_df, [("shop_orders", *row) for row in expected])
    assert_rows(
        spark.read.parquet(batch_path),
        read_rows(source(shop_orders=after), "shop_orders"),
    )


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_filter_by_keys_avoids_full_shuffle(spark, how):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS id")
    keys_df = spark.range(0, 20_000, 200).selectExpr("nullif(id, 0) AS id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = filter_by_keys(df, keys_df, how)
        assert count_shuffled_rows(filtered_df) < 1000
    expected = [n for n in range(20_000) if (n % 200 == 0) == (how == "left_semi")]
    assert_rows(filtered_df, [(n or None,) for n in expected])
