"""Command-line interface with one subcommand per job, for manual or scheduled runs.

A failed data quality check or load is logged and exits with code 1.
"""

import inspect
import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake.errors import CartlakeError
from cartlake.plans import backfill, quarantine
from cartlake.plans.audit import audit_lake
from cartlake.plans.bronze import copy_to_bronze
from cartlake.plans.changes import diff_snapshots
from cartlake.plans.csv_load import load_csv_folder
from cartlake.plans.gold import publish_gold, read_gold
from cartlake.plans.incremental import refresh_incrementally
from cartlake.plans.lake import Lake
from cartlake.plans.merge import merge_orders
from cartlake.plans.mirror import audit_mirror
from cartlake.plans.refresh import check_gold, refresh, run_stages
from cartlake.plans.silver import order_line_facts, publish_silver
from cartlake.quality.gates import require_non_empty
from cartlake.reports import REPORTS
from cartlake.schemas import BUYER_ID, SOURCE
from cartlake.session import build_session
from cartlake.sources.csv_files import CsvFolder
from cartlake.sources.database import Database
from cartlake.sources.parquet import ParquetFolder
from cartlake.sources.scratch import cached
from cartlake.sources.store import TableStore
from cartlake.streaming import alerts, ingest, totals
from cartlake.streaming.runtime import read_source_stream
from cartlake.tables.dashboard import DEFAULT_TOP_N, TOP_N_RANGE, build_panels

log = logging.getLogger(__name__)

# Read credentials from the environment, as command-line arguments are visible to all local users.
_CREDENTIAL_ENV_VARS = {"user": "CARTLAKE_DB_USER", "password": "CARTLAKE_DB_PASSWORD"}

# Window partition columns of the ranked reports, used to sort rankings for display.
_RANK_PARTITION_COLUMNS = ("table_name", "category", BUYER_ID)

# Maps each stream name to its streaming job and source tables.
_STREAMS = {
    "order-items": (ingest.append_order_items, ["order_items"]),
    "reviews": (ingest.append_new_reviews, ["order_reviews"]),
    "daily-orders": (totals.track_daily_orders, ["shop_orders"]),
    "region-revenue": (totals.track_region_revenue, ["order_payments"]),
    "seller-scores": (totals.track_seller_scores, ["order_reviews"]),
    "late-complaints": (
        alerts.alert_on_late_complaints,
        ["shop_orders", "order_reviews"],
    ),
    "overdue-orders": (alerts.watch_overdue_orders, ["shop_orders"]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    session = spark or build_session(f"cartlake {args.command}", dict(args.conf))
    try:
        args.run(session, args)
    except CartlakeError as error:
        log.error("%s failed: %s", args.command, error, exc_info=error.__cause__)
        return 1
    finally:
        if session is not spark:
            session.stop()
    return 0


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load the CSV exports into the source tables that are still empty."""
    csv_folder = CsvFolder(spark, args.csv, dict(args.file_name), args.split_files)
    load_csv_folder(csv_folder, _open_source(spark, args))


def _check_source(spark: SparkSession, args: Namespace) -> None:
    """Fail unless all nine source tables hold rows."""
    require_non_empty(_open_source(spark, args), SOURCE)


def _build_bronze(spark: SparkSession, args: Namespace) -> None:
    """Copy the source tables to the bronze layer."""
    source = _open_source(spark, args)
    lake = _open_lake(spark, args)
    # Record this as an incomplete run so `catch-up` knows that silver may lag behind bronze.
    run_stages(lake, {"bronze_alone": lambda: copy_to_bronze(source, lake)})


def _build_silver(spark: SparkSession, args: Namespace) -> None:
    """Publish the two silver tables."""
    publish_silver(_open_lake(spark, args))


def _build_gold(spark: SparkSession, args: Namespace) -> None:
    """Publish the four gold tables."""
    publish_gold(_open_lake(spark, args))


def _check_gold(spark: SparkSession, args: Namespace) -> None:
    """Fail unless all four gold tables hold rows."""
    check_gold(_open_lake(spark, args))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run check-source, bronze, silver, gold and check-gold."""
    refresh(
        _open_source(spark, args),
        _open_lake(spark, args),
        args.resume,
        args.retry_after,
    )


def _refresh_incremental(spark: SparkSession, args: Namespace) -> None:
    """Bring a refreshed lake up to a later extract, reworking only what changed."""
    refresh_incrementally(_open_source(spark, args), _open_lake(spark, args))


def _list_changes(spark: SparkSession, args: Namespace) -> None:
    """List the keys in which the source differs from the bronze layer."""
    changes = diff_snapshots(
        _open_lake(spark, args).bronze, _open_source(spark, args), args.order_batch
    )
    _write_or_show("changes", changes, args)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Report which stored tables are missing, empty or off their schema."""
    _write_or_show("lake_audit", audit_lake(spark, args.root, args.strict), args)


def _audit_mirror(spark: SparkSession, args: Namespace) -> None:
    """Compare the database copies of the tables with the files."""
    if not args.mirror:
        raise CartlakeError("there is nothing to compare without --mirror")
    _write_or_show("mirror_audit", audit_mirror(_open_lake(spark, args)), args)


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split the bronze orders and items into valid and quarantined silver tables."""
    bronze_path = _open_lake(spark, args).bronze.path
    quarantine.quarantine_orders(spark, bronze_path, args.root)
    quarantine.quarantine_order_items(spark, bronze_path, args.root)


def _build_order_lines(spark: SparkSession, args: Namespace) -> None:
    """Write the wide silver table of sold units."""
    order_line_facts(spark, _open_lake(spark, args).bronze.path, args.root)


def _merge_orders(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of order rows into the table of current orders."""
    orders = spark.read.schema(SOURCE["shop_orders"]).parquet(args.orders)
    merge_orders(_open_lake(spark, args), orders, args.batch)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Store the silver orders by purchase month, or rebuild one month."""
    lake = _open_lake(spark, args)
    inputs = map(
        lake.inputs.read,
        ("shop_orders", "customers", "order_payments", "order_reviews"),
    )
    if args.month:
        backfill.rebuild_month(lake, args.month, *inputs)
    else:
        backfill.write_all_months(lake, *inputs)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table current from arriving files."""
    job, tables = _STREAMS[args.job]
    streams = [
        read_source_stream(spark, f"{args.inbox}/{table}", table) for table in tables
    ]
    job(_open_lake(spark, args), *streams, interval=args.every).awaitTermination()


def _show_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the dashboard panels of the stored gold tables, reading each table once."""
    gold = _open_lake(spark, args).gold
    with ExitStack() as stack:
        gold_tables = read_gold(gold.mirror or gold)
        tables = {
            table: stack.enter_context(cached(df)) for table, df in gold_tables.items()
        }
        for name, panel in build_panels(tables, args.top).items():
            _write_or_show(name, panel, args)


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on a folder of source or bronze tables."""
    _write_or_show(args.name, REPORTS[args.name](spark, args.tables), args)


def _open_database(
    spark: SparkSession, url: str, args: Namespace, **kwargs
) -> Database:
    credentials = {
        name: os.environ[key]
        for name, key in _CREDENTIAL_ENV_VARS.items()
        if key in os.environ
    }
    properties = credentials | dict(args.jdbc_option)
    return Database(spark, url, properties, connections=args.connections, **kwargs)


def _open_source(spark: SparkSession, args: Namespace) -> TableStore:
    if not args.source.startswith("jdbc:"):
        return ParquetFolder(spark, args.source)
    names = dict(args.table_name)
    return _open_database(
        spark, args.source, args, schema=args.source_schema, table_names=names
    )


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    if not getattr(args, "mirror", None):
        return Lake.at(spark, args.root)
    database = _open_database(spark, args.mirror, args)
    return Lake.at(
        spark, args.root, database=database, mirror_bronze=args.mirror_bronze
    )


def _write_or_show(name: str, df: DataFrame, args: Namespace) -> None:
    if args.out:
        row_count = ParquetFolder(df.sparkSession, args.out).write(name, df)
        log.info("wrote %d rows of %s", row_count, name)
    else:
        print(name)
        if "rank_no" in df.columns:
            partition_cols = [
                column for column in _RANK_PARTITION_COLUMNS if column in df.columns
            ]
            df = df.orderBy(*partition_cols, "rank_no")
        df.show(args.show, truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _repeatable_option(metavar: str, help_text: str) -> dict:
    base_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    return base_kwargs | {"metavar": metavar, "help": help_text}


_OPTIONS = {
    "name": {
        "choices": REPORTS,
        "metavar": "NAME",
        "help": f"one of: {', '.join(REPORTS)}",
    },
    "job": {"choices": _STREAMS},
    "--root": {"required": True, "help": "folder of the lake"},
    "--source": {"required": True, "help": "folder of Parquet tables, or a JDBC URL"},
    "--source-schema": {"help": "database schema of the source tables"},
    "--table-name": _repeatable_option(
        "TABLE=NAME", "a source table's name in the database"
    ),
    "--mirror": {"help": "JDBC URL of the database that mirrors silver and gold"},
    "--mirror-bronze": {"action": "store_true", "help": "mirror the bronze layer too"},
    "--connections": {
        "type": int,
        "default": 8,
        "help": "parallel connections per table",
    },
    "--jdbc-option": _repeatable_option(
        "KEY=VALUE", "an option for Spark's JDBC source"
    ),
    "--csv": {"required": True, "help": "folder of the CSV exports"},
    "--file-name": _repeatable_option(
        "TABLE=FILE", "a table's file, if it is not <table>.csv"
    ),
    "--split-files": {
        "action": "store_true",
        "help": "read strict RFC 4180 files in parallel",
    },
    "--strict": {"action": "store_true", "help": "fail unless every table is ok"},
    "--order-batch": {
        "help": "new folder for the new and changed orders, to feed merge-orders"
    },
    "--resume": {
        "action": "store_true",
        "help": "go on where an unfinished last run stopped",
    },
    "--retry-after": {
        "type": float,
        "metavar": "SECONDS",
        "help": "retry a broken stage once",
    },
    "--orders": {"required": True, "help": "Parquet file or folder of raw order rows"},
    "--batch": {"required": True, "type": int, "help": "number of the batch"},
    "--month": {
        "type": _parse_month,
        "metavar": "YYYY-MM",
        "help": "the only month to rebuild",
    },
    "--inbox": {
        "required": True,
        "help": "folder with one folder of arriving files per table",
    },
    "--every": {"help": "interval such as '1 minute'; without it, catch up and stop"},
    "--tables": {"required": True, "help": "folder of source tables, or <root>/bronze"},
    "--top": {
        "type": int,
        "choices": TOP_N_RANGE,
        "default": DEFAULT_TOP_N,
        "metavar": "5..20",
    },
    "--out": {
        "help": "folder to write the whole result to as Parquet, instead of showing it"
    },
    "--show": {"type": int, "default": 50, "help": "rows to show"},
    "--conf": _repeatable_option(
        "KEY=VALUE", "a Spark setting, which overrides the library's own"
    ),
}

_JDBC_OPTIONS = ("--connections", "--jdbc-option")
_SOURCE_OPTIONS = ("--source", "--source-schema", "--table-name", *_JDBC_OPTIONS)
_LAKE_OPTIONS = ("--root", "--mirror", "--mirror-bronze")
_MIRRORED_LAKE_OPTIONS = (*_LAKE_OPTIONS, *_JDBC_OPTIONS)
_OUTPUT_OPTIONS = ("--out", "--show")

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], None], Sequence[str]]
] = {
    "load-csv": (
        _load_csv,
        ["--csv", "--file-name", "--split-files", *_SOURCE_OPTIONS],
    ),
    "check-source": (_check_source, _SOURCE_OPTIONS),
    "bronze": (_build_bronze, [*_SOURCE_OPTIONS, *_LAKE_OPTIONS]),
    "silver": (_build_silver, _MIRRORED_LAKE_OPTIONS),
    "gold": (_build_gold, _MIRRORED_LAKE_OPTIONS),
    "check-gold": (_check_gold, _MIRRORED_LAKE_OPTIONS),
    "refresh": (
        _refresh,
        [*_SOURCE_OPTIONS, *_LAKE_OPTIONS, "--resume", "--retry-after"],
    ),
    "catch-up": (_refresh_incremental, [*_SOURCE_OPTIONS, *_LAKE_OPTIONS]),
    "changes": (
        _list_changes,
        [*_SOURCE_OPTIONS, "--root", "--order-batch", *_OUTPUT_OPTIONS],
    ),
    "audit": (_audit, ["--root", "--strict", *_OUTPUT_OPTIONS]),
    "audit-mirror": (_audit_mirror, [*_MIRRORED_LAKE_OPTIONS, *_OUTPUT_OPTIONS]),
    "quarantine": (_quarantine, ["--root"]),
    "order-lines": (_build_order_lines, ["--root"]),
    "merge-orders": (_merge_orders, ["--root", "--orders", "--batch"]),
    "backfill": (_backfill, ["--root", "--month"]),
    "stream": (_run_stream, ["job", "--root", "--inbox", "--every"]),
    "dashboard": (
        _show_dashboard,
        [*_MIRRORED_LAKE_OPTIONS, "--top", *_OUTPUT_OPTIONS],
    ),
    "report": (_run_report, ["name", "--tables", *_OUTPUT_OPTIONS]),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cartlake", description="Jobs and reports of a marketplace lake."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in (*options, "--conf"):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
