"""Helpers for reading streaming sources and starting streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartlake.plans.lake import Lake, Layer
from cartlake.schemas import SOURCE
from cartlake.sources.keyed_table import KeyedTable
from cartlake.sources.scratch import cached, scratch_table


def read_source_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a source table from the Parquet files in `input_dir` and its subdirectories."""
    return (
        spark.readStream.schema(SOURCE[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


def start_append_stream(
    lake: Lake, layer: Layer, table: str, df: DataFrame, interval: str | None
) -> StreamingQuery:
    """Append `df` to a Parquet table. The file sink's commit log ensures exactly-once writes."""
    writer = df.writeStream.format("parquet").option("path", layer.location(table))
    return _start_query(lake, table, writer, interval)


def start_foreach_batch(
    lake: Lake,
    name: str,
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    tables: Sequence[KeyedTable],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch's new or updated rows.

    The callback must be idempotent because batches can be replayed. Each batch is cached so it can
    be read more than once. Old versions of the output `tables` are expired after each call.
    """

    def process_and_expire(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            process_batch(batch_df, batch_id)
        for table in tables:
            table.expire()

    writer = df.writeStream.outputMode("update").foreachBatch(process_and_expire)
    return _start_query(lake, name, writer, interval)


def materialize_static_lookup(df: DataFrame, key: str) -> DataFrame:
    """Materialize a lookup table, sorting partitions by `key` so small batches skip most data."""
    return scratch_table(df.sortWithinPartitions(key))


def _start_query(
    lake: Lake, name: str, writer: DataStreamWriter, interval: str | None
) -> StreamingQuery:
    """Trigger every `interval` (e.g. '1 minute'); if unset, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = f"{lake.root}/_checkpoints/{name}"
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
