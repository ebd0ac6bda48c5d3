"""End-to-end tests that run CLI commands in the order an operator would."""

import pytest

from cartlake.cli import main
from cartlake.plans import backfill
from cartlake.plans.merge import get_current_orders_table
from cartlake.schemas import SOURCE
from cartlake.sources.parquet import read_table
from cartlake.streaming.totals import region_revenue_table
from tests.support import assert_rows, read_rows, write_table


@pytest.fixture
def run(spark):
    return lambda line: main(line.split(), spark)


def test_runs_pipeline_stages_and_incremental_jobs(run, messy_dir, lake, tmp_path):
    payments = read_rows(messy_dir, "order_payments")
    write_table(tmp_path / "inbox/order_payments/1.parquet", "order_payments", payments)
    assert (
        run(f"check-gold --root {lake.root}")
        == run(f"audit --strict --root {lake.root}")
        == 1
    )
    for command in (
        f"bronze --source {messy_dir}",
        *("silver", "gold", "check-gold", "quarantine", "order-lines"),
        *("backfill", "backfill --month 2023-11"),
        f"merge-orders --orders {messy_dir}/shop_orders.parquet --batch 1",
        f"stream region-revenue --inbox {tmp_path}/inbox",
        *("audit --strict", f"changes --source {messy_dir}"),
    ):
        assert run(f"{command} --root {lake.root}") == 0

    assert (
        backfill.read_months(lake).count()
        == lake.silver.read("orders_enriched").count()
    )
    assert get_current_orders_table(lake).last_batch() == 1
    assert_rows(
        region_revenue_table(lake).read(), lake.gold.read("ca_par_region").collect()
    )


def test_report_prints_to_stdout(run, messy_dir, capsys):
    assert run(f"report gold_delivery_delay --tables {messy_dir}") == 0
    assert "delai_moyen_jours" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "report nonsense --tables x",
        "dashboard --root x --top 21",
        "backfill --root x --month November",
        "check-source --source x --table-name orders",
    ],
)
def test_invalid_arguments_are_rejected_before_any_job_starts(run, line):
    with pytest.raises(SystemExit):
        run(line)
