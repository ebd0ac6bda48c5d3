"""Read-only audit of an existing lake, based only on its stored tables."""

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cartlake.errors import LakeAuditError
from cartlake.plans.lake import Lake, Layer
from cartlake.schemas import COUNT, TEXT, columns, departures
from cartlake.session import run_concurrently, create_small_df

log = logging.getLogger(__name__)

_REPORT_SCHEMA = columns(layer=TEXT, table_name=TEXT, n_rows=COUNT, finding=TEXT)


def audit_lake(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Report the row count and status (missing, wrong_schema, empty or ok) of all fifteen tables.

    A folder with no data files, such as one left by a failed write, counts as missing. Failures are
    logged as a single warning, or raised as a single `LakeAuditError` if `strict` is set.
    """
    layers = Lake.at(spark, root).tables()
    results = run_concurrently(
        spark, lambda table: _audit_table(layers[table], table), layers
    )
    if failures := {
        table: finding for table, (_, finding) in results.items() if finding != "ok"
    }:
        if strict:
            raise LakeAuditError(failures)
        log.warning("%s", LakeAuditError(failures))
    rows = [(layer.name, table, *results[table]) for table, layer in layers.items()]
    return create_small_df(spark, rows, _REPORT_SCHEMA)


def _audit_table(layer: Layer, table: str) -> tuple[int, str]:
    if not layer.exists(table):
        return 0, "missing"
    try:
        df = layer.spark.read.parquet(layer.location(table))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return 0, "missing"
    n_rows = df.count()
    if departures(table, df.schema):
        return n_rows, "wrong_schema"
    return n_rows, "ok" if n_rows else "empty"
