"""Quality gates that check tables exist, are non-empty and have the expected schema."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake import schemas
from cartlake.errors import EmptyTableError, SchemaMismatchError
from cartlake.operators.frames import report_per_table
from cartlake.session import run_concurrently, create_small_df
from cartlake.sources.parquet import ParquetFolder
from cartlake.sources.store import TableStore

log = logging.getLogger(__name__)


def count_rows(store: TableStore, tables: Iterable[str]) -> DataFrame:
    """Return `n_rows` and an `ok` (non-empty) flag per table. Missing tables count as empty."""

    def count_table_rows(table: str) -> DataFrame:
        if store.exists(table):
            return store.row_count(table)
        return create_small_df(
            store.spark, [(0,)], schemas.columns(n_rows=schemas.COUNT)
        )

    return report_per_table(tables, count_table_rows).withColumn(
        "ok", col("n_rows") > 0
    )


def has_rows(store: TableStore, table: str) -> bool:
    """Return whether the table exists and is non-empty. The scan stops at the first row."""
    return store.exists(table) and not store.read(table).isEmpty()


def require_non_empty(store: TableStore, tables: Iterable[str]) -> None:
    """Raise `EmptyTableError` listing any tables that are missing or empty."""
    if empty_tables := _find_empty_tables(store, tables):
        raise EmptyTableError(empty_tables)


def warn_if_empty(store: TableStore, tables: Iterable[str]) -> list[str]:
    """Log and return missing or empty tables, for callers that can continue without them."""
    if empty_tables := _find_empty_tables(store, tables):
        log.warning("missing or empty: %s", ", ".join(empty_tables))
    return empty_tables


def require_schema(table: str, df: DataFrame) -> None:
    """Raise `SchemaMismatchError` listing any columns that differ from the declared schema."""
    if mismatches := schemas.departures(table, df.schema):
        raise SchemaMismatchError(mismatches)


def _find_empty_tables(store: TableStore, tables: Iterable[str]) -> list[str]:
    has_rows_by_table = run_concurrently(
        store.spark, lambda table: has_rows(store, table), tables
    )
    return [table for table, ok in has_rows_by_table.items() if not ok]


def check_source_tables(
    spark: SparkSession, source_dir: str, strict: bool = False
) -> DataFrame:
    """Report whether each of the nine source tables has rows. If `strict`, raise unless all do."""
    source = ParquetFolder(spark, source_dir)
    if strict:
        require_non_empty(source, schemas.SOURCE)
    return count_rows(source, schemas.SOURCE)
