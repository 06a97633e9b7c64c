"""Compare every SQL-expressible query with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import pytest

from ratemill.analytics import fetch_history, network, periods, risk, trends
from ratemill.ingest import currency_list, quarantine, responses
from ratemill.models import enriched, facts, staging
from ratemill.plans import (
    backfill,
    bootstrap,
    corrections,
    daily_load,
    daily_refresh,
    gaps,
    incremental,
    purge,
    repair,
)
from ratemill.quality import audits, plausibility, suite, upkeep
from ratemill.reports import charts, conversion, dashboard
from ratemill.specs import build_spec_sql
from ratemill.streaming import alerts, closes, intraday, loads
from tests.support import assert_matches_sql

QUERIES = [
    responses.ingest_range_payloads,
    responses.ingest_daily_payloads,
    quarantine.incoming_quarantine,
    quarantine.payload_quarantine,
    currency_list.load_currency_list,
    currency_list.merge_currency_list,
    staging.stg_fx_rates,
    enriched.int_fx_enriched,
    facts.fct_exchange_rates,
    suite.dq_summary,
    suite.dq_failing_values,
    suite.dq_failing_facts,
    suite.dq_incoming_summary,
    audits.load_run_audit,
    audits.load_counts,
    audits.payload_reconciliation,
    plausibility.missing_trading_days,
    plausibility.rate_spikes,
    plausibility.triangular_consistency,
    upkeep.source_freshness,
    upkeep.refetch_requests,
    upkeep.currency_list_coverage,
    backfill.backfill_history,
    daily_load.daily_load,
    daily_refresh.daily_refresh,
    purge.purge_retired_base,
    repair.repair_raw_rates,
    corrections.merge_rate_corrections,
    incremental.incremental_fact_refresh,
    incremental.incremental_monthly_refresh,
    incremental.refresh_after_purge,
    bootstrap.bootstrap_warehouse,
    bootstrap.publish_open_marts,
    gaps.close_rate_gaps,
    charts.pair_trend_chart,
    dashboard.latest_rates,
    dashboard.headline_rates,
    dashboard.daily_movers,
    dashboard.rate_trend,
    dashboard.monthly_volatility_by_base,
    dashboard.region_distribution,
    dashboard.trend_cube,
    conversion.rates_by_base_wide,
    conversion.rebased_rates,
    conversion.calendar_filled_rates,
    conversion.convert_amounts_asof,
    periods.period_bars,
    periods.month_end_performance,
    trends.trend_streaks,
    trends.moving_average_crossovers,
    trends.currency_strength_index,
    risk.rolling_return_volatility,
    risk.ewma_rate_volatility,
    risk.max_drawdown,
    risk.value_at_risk,
    risk.benchmark_beta,
    fetch_history.intraday_rolling_measures,
    fetch_history.rate_revision_history,
    fetch_history.rates_as_known,
    network.conversion_routes,
    network.peg_blocs,
    network.arbitrage_round_trips,
    loads.stream_payload_upsert,
    loads.stream_insert_new_rates,
    loads.stream_fetch_health,
    closes.stream_latest_rates,
    closes.stream_monthly_summary,
    closes.stream_rolling_measures,
    intraday.stream_hourly_bars,
    intraday.stream_cross_rates,
    intraday.stream_fetch_sessions,
    alerts.stream_range_breakouts,
]

# Simulate query plans on a large cluster: no automatic broadcast joins and no partition coalescing.
# The time zone has a 45-minute offset and observes daylight saving time.
STRESS_TEST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@pytest.fixture(scope="module")
def comparisons(started_cases, spark, sample_dir, awkward_dir, empty_dir):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    sessions = {dataset: spark.newSession() for dataset in data_dirs}
    for key, value in STRESS_TEST_CONF.items():
        sessions["awkward"].conf.set(key, value)

    def compare(tables, query):
        assert_matches_sql(
            query(sessions[tables], data_dirs[tables]),
            build_spec_sql(query.__name__),
            data_dirs[tables],
        )

    return started_cases(test_query_equals_its_sql, compare)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_equals_its_sql(request, comparisons, tables, query):
    comparisons[request.node.name].result()
