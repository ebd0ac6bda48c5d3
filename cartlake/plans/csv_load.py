"""Initial load of the source tables from CSV exports. Safe to rerun until all are loaded."""

import logging
from enum import StrEnum

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from cartlake.errors import CartlakeError, LoadError
from cartlake.operators.frames import report_per_table
from cartlake.quality.gates import has_rows
from cartlake.quality.profile import compute_control_totals
from cartlake.schemas import SOURCE
from cartlake.session import run_concurrently
from cartlake.sources.csv_files import CsvFolder
from cartlake.sources.store import TableStore

log = logging.getLogger(__name__)


class LoadStatus(StrEnum):
    """The result of loading one table."""

    LOADED = "loaded"
    SKIPPED = "skipped"
    MISSING = "missing"
    FAILED = "failed"


def load_csv_folder(source: CsvFolder, target: TableStore) -> dict[str, LoadStatus]:
    """Load each of the nine tables that is missing or empty in `target`.

    A missing or unreadable input does not block the others. After all have been attempted, a single
    `LoadError` lists the inputs that were not loaded; a rerun retries only those.
    """
    statuses = run_concurrently(
        source.spark, lambda table: _load_table(source, target, table), SOURCE
    )
    failed_files = [
        source.file_name(table)
        for table, status in statuses.items()
        if status in (LoadStatus.MISSING, LoadStatus.FAILED)
    ]
    if failed_files:
        raise LoadError(failed_files, statuses)
    return statuses


def _load_table(source: CsvFolder, target: TableStore, table: str) -> LoadStatus:
    try:
        if has_rows(target, table):
            log.info("skipped %s: it already has rows", table)
            return LoadStatus.SKIPPED
        if not source.exists(table):
            log.warning("cannot load %s: %s is missing", table, source.location(table))
            return LoadStatus.MISSING
        n_rows = target.write(table, source.read(table))
        log.info("loaded %s: %d rows", table, n_rows)
        return LoadStatus.LOADED
    except (CartlakeError, PySparkException, Py4JJavaError):
        log.exception("cannot load %s from %s", table, source.location(table))
        return LoadStatus.FAILED


def load_report(target: TableStore) -> DataFrame:
    """Report the row count, null count and control total of each column in the nine tables."""
    return report_per_table(
        SOURCE, lambda table: compute_control_totals(target.read(table))
    )
