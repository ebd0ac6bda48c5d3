"""Corpus table reader and DataFrame helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from cartlake.operators.ranking import top_n_rows_per_group


def read_corpus(
    spark: SparkSession, input_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table: `documents`, `pages`, `labels` or `benchmark`."""
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def document_key() -> Column:
    """Build a non-null join `key` that distinguishes texts with a null or duplicate `doc_id`."""
    return struct("doc_id", xxhash64(empty_if_null("text")).alias("text_hash")).alias(
        "key"
    )


def pack_rows(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack all columns into a `row` struct to avoid name collisions with `extra_cols`."""
    return df.select(struct("*").alias("row"), *extra_cols)


def deduplicate_by_key(df: DataFrame, key: str, *order_by: Column) -> DataFrame:
    """Keep the first packed row per `key`, breaking ties deterministically by content hash."""
    return top_n_rows_per_group(
        df, [key], [*order_by, xxhash64(col("row").cast("string"))], 1
    )
