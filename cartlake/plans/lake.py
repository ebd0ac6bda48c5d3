"""Bronze, silver and gold lake layers, with quality gates applied when publishing tables."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.errors import EmptyTableError
from cartlake.quality.gates import require_schema
from cartlake.schemas import GOLD, SILVER, SOURCE
from cartlake.session import run_concurrently
from cartlake.sources.database import Database
from cartlake.sources.keyed_table import KeyedTable
from cartlake.sources.parquet import ParquetFolder
from cartlake.sources.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Layer(ParquetFolder):
    """A folder of Parquet tables, optionally mirrored to a database schema."""

    mirror: Database | None = None

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def location(self, table: str) -> str:
        """Return the table's path. Valid and quarantined rows are two partitions of one folder."""
        base_table, _, suffix = table.rpartition("_")
        if suffix in ("valid", "quarantine"):
            return f"{super().location(f'{base_table}_screened')}/outcome={suffix}"
        return super().location(table)

    def publish(self, tables: Tables, origins: Tables | None = None) -> dict[str, int]:
        """Validate and overwrite the tables, and return the number of rows written to each.

        If any table has the wrong schema or is empty, none are written, so readers keep valid
        tables from a single earlier run. The DataFrames are materialized for this check unless
        `origins` maps each table to a cheap DataFrame that is empty if and only if the table is.
        The mirror is loaded from the written files, so both copies come from one evaluation.
        """
        for table, df in tables.items():
            require_schema(table, df)
        if origins is None:
            tables = origins = self._for_each(tables, lambda _, df: materialize(df))
        is_empty = self._for_each(origins, lambda _, df: df.isEmpty())
        if empty_tables := [table for table in tables if is_empty[table]]:
            raise EmptyTableError(empty_tables)

        row_counts = self._for_each(tables, self.write)
        for table, df in tables.items():
            if self.mirror:
                self.mirror.write(table, self.read(table))
            log.info(
                "published %s: %d rows of %s", table, row_counts[table], dict(df.dtypes)
            )
        return row_counts

    def keyed(self, table: str, schema: StructType, keys: Sequence[str]) -> KeyedTable:
        """Return a table in this layer that is maintained by upserts instead of overwrites."""
        return KeyedTable(self.spark, f"{self.path}/{table}", schema, keys)

    def _for_each[Result](
        self, tables: Tables, func: Callable[[str, DataFrame], Result]
    ) -> dict[str, Result]:
        return run_concurrently(
            self.spark, lambda table: func(table, tables[table]), tables
        )


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold layers under one root folder. Jobs write only to the lake.

    `inputs` is where silver, gold and streaming jobs read the source tables, normally bronze.
    """

    spark: SparkSession
    root: str
    inputs: ParquetFolder
    bronze: Layer
    silver: Layer
    gold: Layer

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str | None = None,
        *,
        database: Database | None = None,
        mirror_bronze: bool = False,
        bronze_dir: str | None = None,
    ) -> "Lake":
        """Return the lake at `root`, which defaults to a new scratch folder.

        If `database` is set, silver and gold are mirrored to its schemas of the same names, as is
        bronze if `mirror_bronze` is set. If `bronze_dir` is set, source tables are read from that
        folder, which is treated as read-only.
        """
        root = root or create_scratch_folder(spark)
        mirrors = database if mirror_bronze else None, database, database
        bronze, silver, gold = (
            Layer(spark, f"{root}/{name}", mirror and mirror.in_schema(name))
            for name, mirror in zip(("bronze", "silver", "gold"), mirrors, strict=True)
        )
        inputs = ParquetFolder(spark, bronze_dir or bronze.path)
        return cls(spark, root, inputs, bronze, silver, gold)

    def tables(self) -> dict[str, Layer]:
        """Map each of the fifteen tables written by a refresh to its layer."""
        layers = (SOURCE, self.bronze), (SILVER, self.silver), (GOLD, self.gold)
        return {table: layer for tables, layer in layers for table in tables}
