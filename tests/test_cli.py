"""End-to-end tests of the warehouse lifecycle through the CLI."""

from __future__ import annotations

import pytest

from ratemill.cli.catalog import REPORTS, InputTables
from ratemill.cli.commands import EXIT_BAD_DATA
from ratemill.cli.main import main
from ratemill.sources.warehouse import Warehouse
from tests import landing
from tests.support import make_daily_rates, write_sources


def test_end_to_end_from_dirty_table_to_published_marts(
    warehouse, landing_dir, tmp_path, capsys
):
    def run_cli(*args, exit_code=0):
        assert main(["--warehouse", warehouse.root, *map(str, args)]) == exit_code
        return capsys.readouterr().out

    dirty_rows = (
        landing.STORED_RATES
        + make_daily_rates("GBP", "AAA", [3], landing.MONDAY)
        + make_daily_rates("eur", "AAA", [0.9], landing.MONDAY)
    )
    currencies_csv = tmp_path / "currencies.csv"
    currencies_csv.write_text("\n".join(landing.CSV_LINES), encoding="utf-8")

    assert "8 rows imported" in run_cli(
        "import", write_sources(tmp_path / "old", raw_fx_rates=dirty_rows)
    )
    assert "1 rows inserted, 9 stored" in run_cli("backfill", landing_dir)
    assert "2 currencies loaded" in run_cli("currencies", currencies_csv)
    assert "unchanged" in run_cli("currencies", currencies_csv, "--merge")
    assert "raw_fx_rates: failed" in run_cli("build", exit_code=EXIT_BAD_DATA)
    assert "GBP" not in run_cli("purge", "GBP")
    assert "superseded" in run_cli("repair")
    assert "kpi_monthly_summary: passed" in run_cli("build")

    run_cli("load", landing_dir, "--date", landing.FRIDAY, exit_code=EXIT_BAD_DATA)
    options = (
        "--date",
        landing.WEDNESDAY,
        "--currencies",
        currencies_csv,
        "--retry-delay",
        0,
    )
    assert "Success notice" in run_cli("daily", landing_dir, *options)
    assert "updated" in run_cli("merge", landing_dir)
    assert "Success notice" in run_cli("daily", landing_dir, *options, "--incremental")
    assert warehouse.mart("prod_marts", "fct_exchange_rates").read().count() == 11
    run_cli("refresh")
    assert "false" not in run_cli("test", "--store-failures")
    assert "dev_marts.fct_exchange_rates: 11 rows" in run_cli(
        "export", tmp_path / "export"
    )
    assert "EUR/BBB" in run_cli("report", "latest_rates", "--csv", tmp_path / "export")
    assert "BBB" in run_cli("stream", "latest_rates", landing_dir)
    from_clause = "dev_staging_stg_fx_rates JOIN live_latest_rates USING (target_currency, rate_date)"
    assert "6.5" in run_cli(
        "sql",
        f"SELECT sum(live_latest_rates.exchange_rate) FROM {from_clause} WHERE rate_key LIKE '%EUR%'",
    )
    assert "Keys that differ: none" in run_cli("compare")
    assert "2025-03-04: 3 rows" in run_cli("load", landing_dir)
    assert run_cli("load", landing_dir) == ""
    assert "INR" not in run_cli("purge", "INR", "--refresh", "dev")
    assert "only_prod" in run_cli("compare", exit_code=EXIT_BAD_DATA)
    assert "outcome" in run_cli("mend", landing_dir)
    assert "currency_symbol" in run_cli("document")
    assert "inverse" in run_cli(
        "trend", "aaa/eur", "--start", landing.TUESDAY, "--end", landing.TUESDAY
    )
    assert run_cli("superseded") == ""


def test_bootstrap_is_idempotent(warehouse, landing_dir, tmp_path, capsys):
    currencies_csv = tmp_path / "currencies.csv"
    currencies_csv.write_text("\n".join(landing.CSV_LINES * 2), encoding="utf-8")
    for _ in range(2):
        assert (
            main(
                [
                    "--warehouse",
                    warehouse.root,
                    "bootstrap",
                    landing_dir,
                    str(currencies_csv),
                    str(tmp_path / "out"),
                ]
            )
            == 0
        )
        assert "dev_marts.kpi_monthly_summary: 2 rows" in capsys.readouterr().out


def test_build_raises_when_raw_table_is_missing(warehouse):
    with pytest.raises(FileNotFoundError, match="raw_fx_rates"):
        main(["--warehouse", warehouse.root, "build"])


@pytest.fixture(scope="module")
def reports(started_cases, spark, landing_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("reported")))
    for command in (["import"], ["daily", "--retry-delay=0"]):
        assert main(["--warehouse", warehouse.root, *command, landing_dir]) == 0
    inputs = InputTables(warehouse, landing_dir, "prod")
    return started_cases(
        test_a_report_runs_on_the_stored_tables,
        lambda name: REPORTS[name](inputs).toArrow(),
    )


@pytest.mark.parametrize("name", REPORTS)
def test_a_report_runs_on_the_stored_tables(request, reports, name):
    assert reports[request.node.name].result().num_columns > 2
