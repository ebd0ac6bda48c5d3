"""Intermediate results, materialized on shared storage to survive executor loss."""

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cartlake.errors import CartlakeError
from cartlake.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with in-process executors."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise CartlakeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="cartlake-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return files.create_temp_folder(spark, get_shared_folder(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint, for reuse and to truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write to Parquet so that Spark gets accurate size statistics.

    A checkpoint inherits the size estimate of its source plan. In iterative self-joins those
    estimates multiply until planning stalls on numbers with millions of digits. A small result
    of a large input is also never recognized as small enough to broadcast.
    """
    return _stored(df, create_scratch_folder(df.sparkSession))


def apply_materialized_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `steps` in order, writing each result to Parquet and then deleting the previous one."""
    spark = df.sparkSession
    registry = files.TempFolderRegistry()
    parent = create_scratch_folder(spark)
    for i, step in enumerate(steps):
        registry.make(spark, f"{parent}/{i}")
        df = _stored(step(df), f"{parent}/{i}")
        registry.remove(spark, [f"{parent}/{i - 1}"])
    return df


def write_parquet(df: DataFrame, folder: str, mode: str = "error") -> None:
    """Write with the session's codec, defaulting to Zstandard as Snappy compresses IDs poorly."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    df.write.parquet(folder, mode=mode, compression=codec)


def _stored(df: DataFrame, folder: str) -> DataFrame:
    write_parquet(df, f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` within a `with` block. Partitions on a lost executor are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
