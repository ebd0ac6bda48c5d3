"""Command-line interface for the corpus jobs. Spark configuration comes from `spark-submit`."""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartlake.errors import CartlakeError
from cartlake.llm.decontamination import contamination_report
from cartlake.llm.exact_dedup import exact_copy_report
from cartlake.llm.html_text import page_text_report
from cartlake.llm.licenses import license_report
from cartlake.llm.mixing import source_mix_report
from cartlake.llm.personal_data import personal_data_report
from cartlake.llm.quality import quality_report
from cartlake.llm.secret_scan import secret_report
from cartlake.llm.simhash import near_copy_report
from cartlake.llm.warc import archive_round_trip
from cartlake.session import build_session
from cartlake.sources import files

log = logging.getLogger(__name__)

type Job = Callable[[SparkSession, str], DataFrame]

_REPORTS: dict[str, Job] = {
    "archive-round-trip": archive_round_trip,
    "page-text": page_text_report,
    "personal-data": personal_data_report,
    "secrets": secret_report,
    "licenses": license_report,
    "quality": quality_report,
    "exact-copies": exact_copy_report,
    "near-copies": near_copy_report,
    "contamination": contamination_report,
    "source-mix": source_mix_report,
}


def build_job_parser(description: str) -> ArgumentParser:
    """Build a parser with the input and output directory options shared by all jobs."""
    parser = ArgumentParser(description=description)
    parser.add_argument("--tables", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--out", required=True, help="new folder for the result, as Parquet"
    )
    return parser


def run_job(
    job: Job, input_dir: str, output_dir: str, spark: SparkSession | None = None
) -> int:
    """Run a job in the given session or a new one, write its result and return the exit code.

    Fails before running the job if `output_dir` already exists.
    """
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    with nullcontext(spark) if spark else build_session("cartlake corpus") as session:
        try:
            if files.exists(session, output_dir):
                raise CartlakeError(f"{output_dir} exists already")
            job(session, input_dir).write.parquet(output_dir)
        except CartlakeError as error:
            log.error("%s", error)
            return 1
    return 0


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Write the selected report and return the exit code."""
    parser = build_job_parser("Write a report on a corpus.")
    parser.add_argument("report", choices=_REPORTS)
    parser.add_argument(
        "--ledger", help="for secrets: folder that remembers what was scanned"
    )
    args = parser.parse_args(argv)
    if args.ledger and args.report != "secrets":
        parser.error("only the report of secrets keeps a ledger")
    job = (
        partial(secret_report, ledger=args.ledger)
        if args.ledger
        else _REPORTS[args.report]
    )
    return run_job(job, args.tables, args.out, spark)
