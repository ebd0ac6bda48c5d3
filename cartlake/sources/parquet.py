"""Parquet tables, stored as `<folder>/<table>.parquet` (one file or a folder of part files)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cartlake import schemas
from cartlake.errors import SchemaMismatchError
from cartlake.sources import files
from cartlake.sources.scratch import write_parquet


@dataclass(frozen=True)
class ParquetFolder:
    """A `TableStore` backed by a folder: a source export or one layer of the data lake."""

    spark: SparkSession
    path: str

    def location(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"

    def exists(self, table: str) -> bool:
        return files.exists(self.spark, self.location(table))

    def departures(self, table: str) -> list[str]:
        """Return the mismatches between the stored and declared schemas."""
        return schemas.departures(
            table, self.spark.read.parquet(self.location(table)).schema
        )

    def verify(self, table: str) -> None:
        if mismatches := self.departures(table):
            raise SchemaMismatchError(mismatches)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[table]).parquet(
            self.location(table)
        )

    def row_count(self, table: str) -> DataFrame:
        return self.read(table).agg(count("*").alias("n_rows"))

    def write(self, table: str, df: DataFrame) -> int:
        return self._write(table, df, "overwrite")

    def append(self, table: str, df: DataFrame) -> int:
        """Append `df` as new files and return the number of rows written."""
        return self._write(table, df, "append")

    def _write(self, table: str, df: DataFrame, mode: str) -> int:
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("n_rows"))
        write_parquet(observed_df, self.location(table), mode)
        return observation.get["n_rows"]


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table from a folder using its declared schema."""
    return ParquetFolder(spark, folder).read(table)
