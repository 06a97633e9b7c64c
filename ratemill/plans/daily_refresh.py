"""Weekday job: load the rates and currency list, rebuild the marts, run the data tests and write a success marker."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from ratemill.ingest.currency_list import load_currencies, read_csv_lines
from ratemill.plans.build import read_published_tables, rebuild_marts
from ratemill.plans.daily_load import LoadReport, run_daily_load, run_new_loads
from ratemill.plans.incremental import refresh_marts
from ratemill.quality.suite import SuiteResult, run_suite
from ratemill.sources.files import StoragePath
from ratemill.sources.inputs import read_source
from ratemill.sources.schemas import MART_SCHEMAS
from ratemill.sources.warehouse import Warehouse, namespace, create_working_copy

log = logging.getLogger(__name__)

MAX_RETRIES = 2
RETRY_DELAY_SECONDS = 300.0

Result = TypeVar("Result")


@dataclass(frozen=True)
class RefreshReport:
    """The load report, the data test results and the path of the success marker, if one was written."""

    load: LoadReport
    tests: SuiteResult
    notice: str | None


def run_daily_refresh(
    warehouse: Warehouse,
    landing: str,
    requested_date: date | None = None,
    target: str = "prod",
    currency_file: str | None = None,
    retry_delay: float = RETRY_DELAY_SECONDS,
    incremental: bool = False,
    reload_all: bool = False,
) -> RefreshReport:
    """Run the stages in order. A stage that raises is retried up to `MAX_RETRIES` times before the job fails.

    Every stage replaces its output atomically, so the job is safe to rerun. If data tests fail or all new runs are
    rejected, the job skips the success marker but does not raise or roll back. Use `build_and_test_models` to avoid
    publishing marts that fail their tests.

    By default, only unprocessed runs are loaded. Pass `requested_date` to load the runs for that date, or `reload_all`
    to load all landed runs. If all runs for a requested date are rejected, the first stage does raise, so the retries
    give a new run time to land. The currency list is read from `currency_file` if given, otherwise from the landing
    directory. With `incremental`, existing marts are refreshed instead of rebuilt; the result is the same.
    """
    marts_namespace = namespace(target, "marts")

    def run_stage(name: str, func: Callable[[], Result]) -> Result:
        for _ in range(MAX_RETRIES):
            try:
                return func()
            except Exception:
                log.exception(
                    "Stage '%s' broke; trying again in %.0f seconds", name, retry_delay
                )
                time.sleep(retry_delay)
        return func()

    def load_rates() -> LoadReport:
        if not requested_date and not reload_all:
            return run_new_loads(warehouse, landing)
        report = run_daily_load(warehouse, landing, requested_date)
        if requested_date and report.is_refused:
            raise RuntimeError(
                f"no run for {requested_date} can be loaded; outcomes: {report.runs_per_outcome}"
            )
        return report

    def read_currency_lines() -> DataFrame:
        if currency_file:
            return read_csv_lines(warehouse.spark, currency_file)
        return read_source(warehouse.spark, landing, "currency_csv_lines")

    def build_marts() -> None:
        if incremental and all(
            warehouse.mart(marts_namespace, name).exists() for name in MART_SCHEMAS
        ):
            refresh_marts(warehouse, target)
        else:
            rebuild_marts(warehouse, target)

    load_report = run_stage("load rates", load_rates)
    run_stage(
        "load currencies", lambda: load_currencies(warehouse, read_currency_lines())
    )
    run_stage("build marts", build_marts)
    test_results = run_stage(
        "test", lambda: run_suite(warehouse, read_published_tables(warehouse, target))
    )
    succeeded = test_results.passed and not load_report.is_refused
    marker_path = (
        run_stage(
            "notify",
            lambda: _write_success_marker(warehouse, marts_namespace, load_report),
        )
        if succeeded
        else None
    )
    return RefreshReport(load_report, test_results, marker_path)


def _write_success_marker(
    warehouse: Warehouse, marts_namespace: str, load_report: LoadReport
) -> str:
    """Write a marker with a timestamp and the last validated change, so it cannot be mistaken for a later build's."""
    marker = StoragePath(
        warehouse.spark,
        f"{warehouse.root}/notices/{marts_namespace}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}.json",
    )
    last_change = warehouse.mart(marts_namespace, "fct_exchange_rates").bookmark()
    loaded_rows = {
        day.isoformat(): row_count
        for day, row_count in load_report.rows_per_date.items()
    }
    marker.create_text(
        json.dumps(
            {
                "status": "success",
                "last_change": last_change,
                "loaded_rows": loaded_rows,
            }
        )
    )
    return marker.path


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekday job on a copy of the raw table in `data_dir`, and return the resulting monthly summary."""
    warehouse = create_working_copy(spark, data_dir)
    run_daily_refresh(warehouse, data_dir, retry_delay=0.0, reload_all=True)
    return warehouse.mart("prod_marts", "kpi_monthly_summary").read()
