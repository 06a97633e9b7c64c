"""Tests for the shape of the physical plans, which determines performance on a large cluster."""

from __future__ import annotations

import re

import pytest

from ratemill.analytics import periods, risk, trends
from ratemill.ingest import responses
from ratemill.models import enriched, facts
from ratemill.operators.checks import run_checks
from ratemill.quality import plausibility, suite
from ratemill.reports import conversion, dashboard
from ratemill.sources.inputs import read_source
from tests.support import settings

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "999",
}


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query):
        with settings(spark, NO_BROADCAST_CONF):
            query(spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "query",
    [
        enriched.int_fx_enriched,
        facts.read_facts,
        plausibility.rate_spikes,
        conversion.rates_by_base_wide,
        conversion.calendar_filled_rates,
        periods.period_bars,
        periods.month_end_performance,
        trends.trend_streaks,
        trends.moving_average_crossovers,
        risk.rolling_return_volatility,
        risk.ewma_rate_volatility,
        risk.max_drawdown,
        risk.value_at_risk,
    ],
)
def test_plan_has_one_filtered_scan_one_shuffle_and_no_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 1)
    assert re.search(r"PushedFilters: \[\w", plan)
    assert not re.search("Python|Pandas|Arrow|Join", plan)


def test_all_rolling_measures_share_one_sort(plan_of):
    assert plan_of(facts.read_facts).count("- Sort ") == 1


def test_payload_is_parsed_once(plan_of):
    assert plan_of(responses.ingest_range_payloads).count("regexp_replace(payload") == 1


@pytest.mark.parametrize("query", [dashboard.daily_movers, dashboard.latest_rates])
def test_top_n_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(query))


def test_conversion_uses_broadcast_join_without_shuffling_amounts(plan_of):
    plan_above_scan = plan_of(conversion.convert_amounts_asof).split("FileScan")[0]
    assert (
        "BroadcastHashJoin" in plan_above_scan and count_shuffles(plan_above_scan) == 0
    )


def test_rate_trend_pushes_down_lower_date_bound(plan_of):
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(rate_date,2025-",
        plan_of(dashboard.rate_trend),
    )


def test_suite_scans_raw_table_three_times_excluding_fact_build(plan_of):
    def run_suite_checks(spark, data_dir):
        tables = suite.build_model_tables(
            *(
                read_source(spark, data_dir, name)
                for name in ("raw_fx_rates", "currency_meta")
            )
        )
        return run_checks(
            {name: (df, suite.checks_of(name)) for name, df in tables.items()}
        )

    plan = plan_of(run_suite_checks)
    assert plan.count("raw_fx_rates.parquet") == 3 and "Window" not in plan
