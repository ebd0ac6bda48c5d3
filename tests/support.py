"""Helpers to write small source tables and to compare results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cartlake.schemas import SOURCE
from cartlake.sql_definitions import SqlDefinitions

SQL = SqlDefinitions()

# Force large-table query plans on small inputs: shuffle joins, many tasks and skew splitting.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
}


def write_table(path: Path, table: str, rows: Iterable[Mapping | Sequence]) -> None:
    """Write rows (dicts or tuples of leading columns) to Parquet. Omitted columns are null."""
    schema = to_arrow_schema(SOURCE[table])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    records = []
    for row in rows:
        record = dict(
            row if isinstance(row, Mapping) else zip(schema.names, row, strict=False)
        )
        assert set(record) <= set(schema.names)
        decimal_values = {
            name: record[name]
            for name in decimal_columns
            if record.get(name) is not None
        }
        records.append(
            record
            | {name: Decimal(str(value)) for name, value in decimal_values.items()}
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    assert set(tables) <= set(SOURCE)
    for table in SOURCE:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the source tables in a folder and return the rows."""
    with duckdb.connect() as connection:
        for table in SOURCE:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def run_sql_definition(folder: str, name: str) -> list[dict]:
    """Run the named SQL definition and return the rows."""
    return run_sql(folder, SQL.statement(name))


def assert_rows(actual: DataFrame, expected: Iterable[Mapping | Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    expected_rows = []
    for row in expected:
        if isinstance(row, Mapping):
            assert list(row) == actual.columns
            row = row.values()
        expected_rows.append(tuple(row))
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:10]}"
    for actual_row, expected_row in zip(
        actual_rows, sorted(expected_rows, key=_sort_key), strict=True
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (
            value is None,
            round(float(value), 6) if isinstance(value, float | Decimal) else value,
        )
        for value in row
    ]


def _values_match(actual: object, expected: object) -> bool:
    if None not in (actual, expected) and float in (type(actual), type(expected)):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return actual == expected


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        is_shuffle = node_type == "ShuffleExchangeExec"
        children = node.children()
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
