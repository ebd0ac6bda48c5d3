"""Tables in a relational database, read and written in parallel over JDBC."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake import schemas
from cartlake.errors import CartlakeError, DatabaseWriteError, SchemaMismatchError
from cartlake.sources.scratch import is_local_mode

log = logging.getLogger(__name__)

# SQLSTATE codes for "no such table or schema" in PostgreSQL, Derby and MySQL.
_NOT_FOUND_STATES = {"42P01", "3F000", "42X05", "42Y07", "42S02"}
_DERBY_DROPPED_STATE = "08006"
_WRITE_ATTEMPTS = 2


@dataclass(frozen=True)
class Database:
    """A `TableStore` backed by one database schema.

    `properties` are passed to Spark's JDBC source (user, password, ...). `table_names` maps our
    table names to the database's where they differ. `connections` limits the parallel readers or
    writers per table. `read_predicates` overrides a table's key ranges with custom partition
    predicates, which must cover each row exactly once.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    table_names: Mapping[str, str] = field(default_factory=dict)
    read_predicates: Mapping[str, Sequence[str]] = field(default_factory=dict)
    connections: int = 8
    batch_size: int = 10_000

    def in_schema(self, schema: str) -> "Database":
        """Return a copy with the same connection settings that targets another schema."""
        return replace(self, schema=schema)

    def location(self, table: str) -> str:
        name = self.table_names.get(table, table)
        return f"{self.schema}.{name}" if self.schema else name

    def exists(self, table: str) -> bool:
        """Return whether the table exists. Other errors, such as connection failures, propagate."""
        try:
            self._query(f"SELECT * FROM {self.location(table)}")
        except (AnalysisException, Py4JJavaError) as error:
            if _get_sql_states(error) & _NOT_FOUND_STATES:
                return False
            raise
        return True

    def verify(self, table: str) -> None:
        self._stored_names(table)

    def read(self, table: str) -> DataFrame:
        """Read the table using one connection per key range.

        The ranges are separate transactions, so the table must not change while it is read.
        """
        db_columns = self._stored_names(table)
        predicates = self.read_predicates.get(table) or self._key_ranges(
            table, db_columns[0]
        )
        df = self.spark.read.jdbc(
            self.url,
            self.location(table),
            predicates=list(predicates),
            properties=self._options(),
        )
        cast_columns = [
            col(name).cast(schema_field.dataType).alias(schema_field.name)
            for name, schema_field in zip(
                db_columns, schemas.TABLE_SCHEMAS[table], strict=True
            )
        ]
        return df.select(cast_columns)

    def row_count(self, table: str) -> DataFrame:
        count_df = self._query(f"SELECT COUNT(*) AS n_rows FROM {self.location(table)}")
        return count_df.select(count_df[0].cast("bigint").alias("n_rows"))

    def write(self, table: str, df: DataFrame) -> int:
        """Truncate and reload the table, preserving its column types, indexes and grants.

        If an executor is lost after a task commits, the retried task inserts duplicates. A row
        count check detects this and retries the write. Tasks commit independently, so a failed
        write empties the table to keep a partial load from being mistaken for a complete one.
        """
        expected_count = df.count()
        try:
            for _ in range(_WRITE_ATTEMPTS):
                self._overwrite(table, df)
                actual_count = self.row_count(table).first().n_rows
                if actual_count == expected_count:
                    return actual_count
                log.warning(
                    "%s holds %d rows, not %d",
                    self.location(table),
                    actual_count,
                    expected_count,
                )
            raise DatabaseWriteError(
                f"{self.location(table)} holds {actual_count} rows, not {expected_count}"
            )
        except Exception:
            self._overwrite(table, df.limit(0))
            raise

    def _overwrite(self, table: str, df: DataFrame) -> None:
        options = {
            **self._options(),
            "truncate": "true",
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(
            self.url, self.location(table), mode="overwrite", properties=options
        )

    def _options(self) -> dict[str, str]:
        size = str(self.batch_size)
        return {
            "fetchsize": size,
            "batchsize": size,
            "preferTimestampNTZ": "true",
        } | dict(self.properties)

    def _query(self, sql: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, f"({sql}) answer", properties=self._options()
        )

    def _stored_names(self, table: str) -> list[str]:
        """Resolve the declared columns to their names in the database, ignoring case."""
        db_columns = self._query(f"SELECT * FROM {self.location(table)}").columns
        db_name_by_lowercase = {name.lower(): name for name in db_columns}
        expected_columns = schemas.TABLE_SCHEMAS[table].names
        if missing := [
            f"{table}.{name}: absent"
            for name in expected_columns
            if name not in db_name_by_lowercase
        ]:
            raise SchemaMismatchError(missing)
        return [db_name_by_lowercase[name] for name in expected_columns]

    def _key_ranges(self, table: str, column: str) -> list[str]:
        """Build partition predicates over equal key ranges: hex for IDs, decimal for zip codes.

        The outer ranges are unbounded and the first includes nulls, so keys in any other format
        are still read exactly once.
        """
        key = f"`{column}`" if self.url.startswith("jdbc:mysql:") else f'"{column}"'
        if self.url.startswith("jdbc:derby:"):
            # Spark writes strings as CLOBs, which Derby cannot compare. A narrower cast would add
            # a truncation warning per row to a list that Derby traverses on every append.
            key = f"CAST({key} AS VARCHAR(32672))"
        format_spec, base = ("04d", 10) if table == "geolocation" else ("04x", 16)
        split_indices = range(1, self.connections)
        bounds = [
            format(base**4 * i // self.connections, format_spec) for i in split_indices
        ]
        if not bounds:
            return ["1 = 1"]
        return [
            f"{key} IS NULL OR {key} < '{bounds[0]}'",
            *(
                f"{key} >= '{low}' AND {key} < '{high}'"
                for low, high in pairwise(bounds)
            ),
            f"{key} >= '{bounds[-1]}'",
        ]


def _get_sql_states(error: AnalysisException | Py4JJavaError) -> set[str]:
    """Collect the SQLSTATE codes from the exception chain of a failed JDBC call."""
    cause = error.java_exception if isinstance(error, Py4JJavaError) else error._origin
    states = set()
    while cause is not None:
        if "getSQLState" in dir(cause):
            states.add(cause.getSQLState())
        cause = cause.getCause()
    return states


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database for running database jobs without a server.

    The database is only visible to this process, so it requires local mode. It is dropped when
    the context exits.
    """
    if not is_local_mode(spark):
        raise CartlakeError(
            "executors cannot reach an embedded database; configure a real one"
        )
    jvm = spark._jvm
    jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:cartlake_{uuid.uuid4().hex}"
    jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url, connections=4)
    finally:
        try:
            jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby reports a successful drop as an exception.
            if _DERBY_DROPPED_STATE not in _get_sql_states(error):
                raise
