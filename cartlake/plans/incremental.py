"""Incremental refresh from a newer snapshot, recomputing only the changed orders and products."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, lit

from cartlake.operators.frames import union_by_name
from cartlake.plans.bronze import copy_to_bronze
from cartlake.plans.changes import get_table_keys, filter_by_keys, diff_snapshots
from cartlake.plans.gold import publish_gold, stored_totals
from cartlake.plans.lake import Lake, Tables
from cartlake.plans.refresh import (
    LAST_STAGE,
    check_gold,
    is_last_run_complete,
    refresh,
    run_stages,
)
from cartlake.quality.gates import require_non_empty
from cartlake.schemas import SOURCE
from cartlake.session import run_concurrently
from cartlake.sources.scratch import scratch_table
from cartlake.sources.store import TableStore
from cartlake.tables.gold import GoldTables, compute_gold_totals, update_gold_totals
from cartlake.tables.silver import enrich_orders, translate_products

log = logging.getLogger(__name__)

_TRANSLATION_TABLE = "product_category_name_translation"


def refresh_incrementally(source: TableStore, lake: Lake) -> list[str]:
    """Apply the changes in `source` to the lake and return the names of the changed tables.

    The result matches a full refresh. Bronze tables with insert-only changes have their new rows
    appended; other changed tables are overwritten. Unaffected silver rows are carried over without
    reparsing dates. Gold totals are updated by subtracting the affected orders' old contribution
    and adding the new one, or recomputed if there are no `stored_totals`. If nothing changed,
    nothing is written.

    Changes are detected against bronze, which is only safe if silver and gold were built from it,
    so this falls back to a full refresh unless the last run completed. The source is read several
    times and must not change during the run.
    """
    if not is_last_run_complete(lake):
        log.warning(
            "%s has no finished last run, so it is refreshed in full", lake.root
        )
        refresh(source, lake)
        return list(SOURCE)

    require_non_empty(source, SOURCE)
    run_concurrently(lake.spark, source.verify, SOURCE)
    changes = diff_snapshots(lake.bronze, source)
    all_keys_grew = bool_and(col("n_rows_after") > col("n_rows_before"))
    all_keys_grew_by_table = dict(
        changes.groupBy("table_name").agg(all_keys_grew).collect()
    )
    changed_tables = [table for table in SOURCE if table in all_keys_grew_by_table]
    if not changed_tables:
        check_gold(lake)
        return changed_tables

    append_candidates = [
        table for table in changed_tables if all_keys_grew_by_table[table]
    ]
    before, after = (
        _copy_changed_rows(store, changes, {*append_candidates, "order_reviews"})
        for store in (lake.bronze, source)
    )
    inserts = {
        table: after[table].exceptAll(before[table])
        for table in append_candidates
        if before[table].exceptAll(after[table]).isEmpty()
    }
    # Reviews have their own key, so a review's previous order ID is only available in bronze.
    silver_order_ids = _find_affected_order_ids(
        lake, changes, before["order_reviews"].union(after["order_reviews"])
    )
    gold_order_ids = scratch_table(
        silver_order_ids.union(get_table_keys(changes, "order_items")).distinct()
    )
    totals = stored_totals(lake)
    old_contribution = (
        _compute_gold_contribution(lake, gold_order_ids) if totals else None
    )

    def update_gold() -> None:
        new_totals = (
            update_gold_totals(
                totals,
                old_contribution,
                _compute_gold_contribution(lake, gold_order_ids),
            )
            if totals
            else None
        )
        publish_gold(lake, new_totals)

    stages = {
        "bronze": lambda: copy_to_bronze(source, lake, changed_tables, inserts),
        "silver": lambda: _update_silver(lake, changes, silver_order_ids),
        "gold": update_gold,
        LAST_STAGE: lambda: check_gold(lake),
    }
    run_stages(lake, stages)
    return changed_tables


def _copy_changed_rows(
    store: TableStore, changes: DataFrame, tables: Iterable[str]
) -> Tables:
    """Copy each table's rows with changed keys from `store` to a scratch table."""

    def copy_rows(table: str) -> DataFrame:
        return scratch_table(
            filter_by_keys(store.read(table), get_table_keys(changes, table))
        )

    return run_concurrently(changes.sparkSession, copy_rows, tables)


def _find_affected_order_ids(
    lake: Lake, changes: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the IDs of orders whose silver rows are affected by the changes."""
    changed_customer_orders = filter_by_keys(
        lake.bronze.read("shop_orders"), get_table_keys(changes, "customers")
    )
    changed_keys = [
        get_table_keys(changes, table) for table in ("shop_orders", "order_payments")
    ]
    return scratch_table(
        union_by_name([*changed_keys, changed_customer_orders, reviews])
        .select("order_id")
        .distinct()
    )


def _compute_gold_contribution(lake: Lake, order_ids: DataFrame) -> GoldTables:
    """Compute the contribution of the given orders, as currently stored, to the gold totals."""
    stored_dfs = lake.silver.read("orders_enriched"), lake.bronze.read("order_items")
    orders, items = (scratch_table(filter_by_keys(df, order_ids)) for df in stored_dfs)
    return compute_gold_totals(orders.withColumn("weight", lit(1)), items)


def _update_silver(lake: Lake, changes: DataFrame, order_ids: DataFrame) -> None:
    recompute_fns = {
        "orders_enriched": lambda: (order_ids, _recompute_orders(lake, order_ids)),
        "products_translated": lambda: _recompute_products(lake, changes),
    }

    def stage_table(table: str) -> DataFrame | None:
        affected_keys, recomputed_df = recompute_fns[table]()
        if affected_keys.isEmpty():
            return None
        unchanged_df = filter_by_keys(
            lake.silver.read(table), affected_keys, "left_anti"
        )
        return scratch_table(unchanged_df.unionByName(recomputed_df))

    staged_tables = run_concurrently(lake.spark, stage_table, recompute_fns)
    tables = {table: df for table, df in staged_tables.items() if df is not None}
    lake.silver.publish(tables, origins=tables)


def _recompute_orders(lake: Lake, order_ids: DataFrame) -> DataFrame:
    """Recompute the silver rows for `order_ids`."""
    read_bronze = lake.bronze.read
    orders = scratch_table(filter_by_keys(read_bronze("shop_orders"), order_ids))
    customers = filter_by_keys(
        read_bronze("customers"), orders.select("customer_id").distinct()
    )
    detail_dfs = (
        filter_by_keys(read_bronze(table), order_ids)
        for table in ("order_payments", "order_reviews")
    )
    return enrich_orders(orders, customers, *detail_dfs)


def _recompute_products(lake: Lake, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the IDs of the affected products and their recomputed silver rows."""
    products = lake.bronze.read("products")
    retranslated_ids = filter_by_keys(
        products, get_table_keys(changes, _TRANSLATION_TABLE)
    ).select("product_id")
    affected_ids = scratch_table(
        retranslated_ids.union(get_table_keys(changes, "products")).distinct()
    )
    return affected_ids, translate_products(
        filter_by_keys(products, affected_ids), lake.bronze.read(_TRANSLATION_TABLE)
    )
