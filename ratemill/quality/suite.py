"""The 22 data quality tests for the raw table, staging and the marts."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.domain import ACCEPTED_BASES, AVERAGE_LABELS, RATE_KEY, TREND_LABELS
from ratemill.functions.caching import built_once
from ratemill.functions.numeric import nearly_equal, round_half_away
from ratemill.functions.rates import rate_key
from ratemill.models.currencies import build_currencies
from ratemill.models.facts import build_facts, read_facts
from ratemill.models.monthly import build_monthly_summary
from ratemill.models.staging import stage_rates
from ratemill.operators.checks import (
    Check,
    CheckedTables,
    accepted_values,
    run_checks,
    find_failing_rows,
    find_failing_values,
    not_null,
    unique,
)
from ratemill.session import run_concurrently
from ratemill.sources.inputs import read_source
from ratemill.sources.scratch import materialize
from ratemill.sources.warehouse import Warehouse, create_scratch_warehouse

log = logging.getLogger(__name__)

_TESTED_FACT_COLUMNS = (
    *RATE_KEY,
    "rate_month",
    "exchange_rate",
    "rolling_30d_avg",
    "rolling_30d_max",
    "daily_change_pct",
    "vs_30d_avg_label",
    "daily_trend",
)


@dataclass(frozen=True)
class SuiteResult:
    """The persisted test results and the names of the failed tests."""

    results: DataFrame
    failed: list[str]

    @property
    def passed(self) -> bool:
        return not self.failed


@built_once
def checks_of(table_name: str) -> Sequence[Check]:
    """Return the data quality checks declared for a table."""
    match table_name:
        case "raw_fx_rates":
            return [
                not_null("rate_date"),
                *_base_currency_checks(),
                not_null("target_currency"),
                not_null("exchange_rate"),
            ]
        case "stg_fx_rates":
            return [
                unique("rate_key", dated=True),
                not_null("rate_key"),
                not_null("rate_date"),
                *_base_currency_checks(),
            ]
        case "fct_exchange_rates":
            return [
                unique("rate_key", dated=True),
                not_null("rate_key"),
                not_null("exchange_rate"),
                *_base_currency_checks(),
                accepted_values("daily_trend", TREND_LABELS),
                accepted_values("vs_30d_avg_label", AVERAGE_LABELS),
                Check("rate_positive", "exchange_rate", F.col("exchange_rate") <= 0.0),
                Check("avg_not_above_max", "rolling_30d_avg", _average_above_maximum()),
            ]
        case "dim_currencies":
            return [unique("currency_code"), not_null("currency_code")]
        case "kpi_monthly_summary":
            return [not_null("avg_rate")]
    raise KeyError(f"no tests are declared for {table_name}")


def _base_currency_checks() -> list[Check]:
    return [not_null("base_currency"), accepted_values("base_currency", ACCEPTED_BASES)]


def _average_above_maximum() -> Column:
    """Flag rows whose rolling average exceeds the rolling maximum by more than floating-point error.

    Rounding alone is not enough: a last-bit error can push the mean of a constant rate across a rounding boundary.
    """
    average = F.col("rolling_30d_avg")
    maximum = F.col("rolling_30d_max")
    return (round_half_away(average, 4) > round_half_away(maximum, 4)) & ~nearly_equal(
        average, maximum
    )


def build_model_tables(
    raw_df: DataFrame, currency_list_df: DataFrame
) -> dict[str, DataFrame]:
    """Build the five tables under test, keyed by name, without publishing them.

    The fact table is materialized once with only the required columns, and the other two marts are derived from it.
    """
    staged_df = stage_rates(raw_df)
    facts_df = materialize(
        build_facts(staged_df).select(*_TESTED_FACT_COLUMNS)
    ).withColumn("rate_key", rate_key())
    return {
        "raw_fx_rates": raw_df,
        "stg_fx_rates": staged_df,
        "fct_exchange_rates": facts_df,
        "dim_currencies": build_currencies(facts_df, currency_list_df),
        "kpi_monthly_summary": build_monthly_summary(facts_df),
    }


def run_suite(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> SuiteResult:
    """Run all tests on the given tables, persist the results and report any failures."""
    results_df = warehouse.store(
        "audit", "test_results", run_checks(_with_checks(tables)).drop("checked_rows")
    )
    failures = (
        results_df.filter("NOT passed")
        .select("table_name", "column_name", "test_name")
        .collect()
    )
    result = SuiteResult(results_df, sorted(".".join(failure) for failure in failures))
    if result.passed:
        log.info("All data tests passed")
    else:
        log.warning(
            "%d data tests failed: %s", len(result.failed), ", ".join(result.failed)
        )
    return result


def store_failing_values(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Persist and return the values that fail the uniqueness and accepted-values tests, for remediation."""
    return warehouse.store(
        "audit", "failing_values", find_failing_values(_with_checks(tables))
    )


def store_failing_rows(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each table's failing rows and the tests they fail to `failing_<table>`, and return them by table name."""

    def store(name: str) -> DataFrame:
        return warehouse.store(
            "audit", f"failing_{name}", find_failing_rows(tables[name], checks_of(name))
        )

    return dict(
        zip(
            tables,
            run_concurrently(
                warehouse.spark, *[partial(store, name) for name in tables]
            ),
            strict=True,
        )
    )


def check_incoming(incoming_df: DataFrame) -> DataFrame:
    """Run the raw and staging tests on incoming rows, before any constraints have been enforced."""
    layers = {
        "source": (incoming_df, checks_of("raw_fx_rates")),
        "staging": (stage_rates(incoming_df), checks_of("stg_fx_rates")),
    }
    return run_checks(layers).withColumnRenamed("table_name", "layer")


def _with_checks(tables: Mapping[str, DataFrame]) -> CheckedTables:
    return {name: (df, checks_of(name)) for name, df in tables.items()}


def _read_model_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return build_model_tables(
        read_source(spark, data_dir, "raw_fx_rates"),
        read_source(spark, data_dir, "currency_meta"),
    )


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all 22 tests on the models built from `data_dir`."""
    return run_suite(
        create_scratch_warehouse(spark), _read_model_tables(spark, data_dir)
    ).results


def dq_failing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that cause test failures in the models built from `data_dir`."""
    return store_failing_values(
        create_scratch_warehouse(spark), _read_model_tables(spark, data_dir)
    )


def dq_failing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failing fact rows for `data_dir`, repeated once per failed test."""
    tables = {"fct_exchange_rates": read_facts(spark, data_dir)}
    return store_failing_rows(create_scratch_warehouse(spark), tables)[
        "fct_exchange_rates"
    ]


def dq_incoming_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the source and staging tests on the incoming rows in `data_dir`."""
    return check_incoming(read_source(spark, data_dir, "incoming_rates"))
