"""Full refresh pipeline: source check, bronze, silver, gold, output check."""

import logging
import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlake.errors import EmptyTableError, SchemaMismatchError
from cartlake.operators.frames import union_by_name
from cartlake.plans.bronze import copy_to_bronze
from cartlake.plans.gold import publish_gold
from cartlake.plans.lake import Lake
from cartlake.plans.silver import publish_silver
from cartlake.quality.gates import count_rows, require_non_empty
from cartlake.schemas import GOLD, SILVER, SOURCE
from cartlake.sources import files
from cartlake.sources.database import Database
from cartlake.sources.parquet import ParquetFolder
from cartlake.sources.store import TableStore

log = logging.getLogger(__name__)

LAST_STAGE = "check_gold"


def refresh(
    source: TableStore,
    lake: Lake,
    resume: bool = False,
    retry_after: float | None = None,
) -> list[str]:
    """Run the five stages in order and return the names of those that ran.

    A failed stage aborts the run, and each completed stage writes a marker under `<root>/_runs`.
    If `resume` is set, an incomplete last run continues from the stage where it stopped.
    If `retry_after` is set, a failed stage is retried once after that many seconds; quality gate
    failures are not retried. Each stage overwrites all of its tables, so partial output from an
    earlier attempt is harmless.
    """
    stages = {
        "check_source": lambda: require_non_empty(source, SOURCE),
        "bronze": lambda: copy_to_bronze(source, lake),
        "silver": lambda: publish_silver(lake),
        "gold": lambda: publish_gold(lake),
        LAST_STAGE: lambda: check_gold(lake),
    }
    return run_stages(lake, stages, resume, retry_after)


def run_stages(
    lake: Lake,
    stages: Mapping[str, Callable[[], object]],
    resume: bool = False,
    retry_after: float | None = None,
) -> list[str]:
    """Execute the stages as one run, which completes when `LAST_STAGE` succeeds; see `refresh`."""
    last_run_id = _get_last_run_id(lake)
    run_dir = f"{lake.root}/_runs/{last_run_id if resume and last_run_id and not is_last_run_complete(lake) else last_run_id + 1}"
    completed = files.children(lake.spark, run_dir)
    pending = [name for name in stages if name not in completed]
    files.touch(lake.spark, f"{run_dir}/started")
    for name in pending:
        log.info("stage %s of run %s", name, run_dir)
        _run_stage(stages[name], retry_after)
        files.touch(lake.spark, f"{run_dir}/{name}")
    return pending


def is_last_run_complete(lake: Lake) -> bool:
    """Return whether the last run completed, meaning all three layers reflect the same snapshot."""
    return files.exists(
        lake.spark, f"{lake.root}/_runs/{_get_last_run_id(lake)}/{LAST_STAGE}"
    )


def check_gold(lake: Lake) -> None:
    """Raise if any of the four gold tables is missing or empty in the lake or its mirror."""
    require_non_empty(lake.gold, GOLD)
    if lake.gold.mirror:
        require_non_empty(lake.gold.mirror, GOLD)


def _run_stage(stage: Callable[[], object], retry_after: float | None) -> None:
    try:
        stage()
    except Exception as error:
        is_validation_error = isinstance(
            error.__cause__ or error, EmptyTableError | SchemaMismatchError
        )
        if is_validation_error or retry_after is None:
            raise
        log.warning(
            "the stage failed and is retried in %g seconds", retry_after, exc_info=True
        )
        time.sleep(retry_after)
        stage()


def _get_last_run_id(lake: Lake) -> int:
    runs = files.children(lake.spark, f"{lake.root}/_runs")
    return max(map(int, filter(str.isdigit, runs)), default=0)


def lake_inventory(lake: Lake) -> DataFrame:
    """Return the row count of each of the fifteen tables written by a refresh."""
    counts = {
        "bronze": count_rows(lake.bronze, SOURCE),
        "silver": count_rows(lake.silver, SILVER),
        "gold": count_rows(lake.gold, GOLD),
    }
    return union_by_name(
        df.select(lit(layer).alias("layer"), "table_name", "n_rows")
        for layer, df in counts.items()
    )


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Refresh all layers from a Parquet source and report each table's row count."""
    lake = Lake.at(spark, root, database=database)
    refresh(ParquetFolder(spark, source_dir), lake, retry_after=0)
    return lake_inventory(lake)
