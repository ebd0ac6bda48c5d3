"""Map-side pre-aggregation for streams.

Spark does not partially aggregate rows before a streaming `dropDuplicates` or join, nor does it
split skewed partitions, so all rows for a hot key would go to one task. These helpers reduce each
key to one row per Arrow batch before the shuffle.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def pre_aggregate(df: DataFrame, summed: str | None = None) -> DataFrame:
    """Sum the `summed` column within each Arrow batch, grouping by all other columns.

    The column keeps its type, which must be wide enough for the sums. Without `summed`, each batch
    is only deduplicated.
    """
    keys = [name for name in df.columns if name != summed]
    aggregations = [(summed, "sum")] if summed else []
    output_cols = [f"{name}_sum" if name == summed else name for name in df.columns]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate(aggregations)
            )
            yield from pa.table(
                aggregated.select(output_cols).columns, schema=batch.schema
            ).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it."""
    return pre_aggregate(df).dropDuplicates()
