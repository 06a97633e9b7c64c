"""Registry of named reports and streams, each bound to the warehouse or landing tables it reads."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ratemill.analytics import fetch_history, network, periods, risk, sketches, trends
from ratemill.domain import HOME_BASE, RETIRED_BASE
from ratemill.ingest.feed import get_accepted_fetches
from ratemill.ingest.responses import (
    parse_daily_responses,
    parse_range_responses,
    extract_range_rates,
)
from ratemill.learning import (
    anomalies,
    clusters,
    factors,
    garch,
    neighbours,
    next_day,
    regimes,
)
from ratemill.learning.returns import get_histories_for_base, get_trainable_histories
from ratemill.models.series import build_daily_series, filter_valid_rates
from ratemill.models.staging import stage_rates
from ratemill.plans.export import star_extract
from ratemill.plans.purge import count_rows_by_base
from ratemill.quality import audits, plausibility, suite, upkeep
from ratemill.reports import charts, conversion, dashboard
from ratemill.sources.inputs import read_source, stream_source
from ratemill.sources.warehouse import Warehouse, namespace
from ratemill.streaming import alerts, closes, intraday, loads
from ratemill.streaming.job import StreamJob


@dataclass(frozen=True)
class InputTables:
    """Lazy access to the input tables of reports and streams. Only the requested tables need to exist."""

    warehouse: Warehouse
    landing: str | None = None
    target: str = "dev"

    def raw(self) -> DataFrame:
        return self.warehouse.raw_rates().required().read()

    def staged(self) -> DataFrame:
        return stage_rates(self.raw())

    def series(self, weight: int = 1) -> DataFrame:
        return build_daily_series(self.raw(), weight)

    def currency_list(self) -> DataFrame:
        return self.warehouse.currency_list().required().read()

    def mart(self, name: str) -> DataFrame:
        return (
            self.warehouse.mart(namespace(self.target, "marts"), name).required().read()
        )

    def facts(self) -> DataFrame:
        return self.mart("fct_exchange_rates")

    def landed(self, name: str = "incoming_rates") -> DataFrame:
        return read_source(self.warehouse.spark, self._landing_of(name), name)

    def fetches(self) -> DataFrame:
        return get_accepted_fetches(self.landed())

    def streamed(self, name: str = "incoming_rates") -> DataFrame:
        return stream_source(self.warehouse.spark, self._landing_of(name), name)

    def _landing_of(self, name: str) -> str:
        if not self.landing:
            raise ValueError(f"name the landing folder that holds {name}")
        return self.landing


REPORTS: dict[str, Callable[[InputTables], DataFrame]] = {
    # Dashboard
    "latest_rates": lambda tables: dashboard.latest_per_pair(tables.raw()),
    "headline_rates": lambda tables: dashboard.derive_headline_rates(tables.series()),
    "daily_movers": lambda tables: dashboard.top_movers(tables.facts()),
    "rate_trend": lambda tables: dashboard.recent_trend(tables.staged()),
    "pair_trend_chart": lambda tables: charts.build_trend_chart(
        tables.raw(), charts.DASHBOARD_CHARTS
    ),
    "monthly_volatility_by_base": lambda tables: dashboard.volatility_by_base(
        tables.mart("kpi_monthly_summary")
    ),
    "region_distribution": lambda tables: dashboard.rates_by_region(
        tables.facts(), tables.currency_list()
    ),
    "trend_cube": lambda tables: dashboard.build_label_cube(
        tables.facts(), tables.currency_list()
    ),
    "star_extract": lambda tables: star_extract(
        tables.mart("kpi_monthly_summary"), tables.mart("dim_currencies")
    ),
    # Currency conversion
    "rates_by_base_wide": lambda tables: conversion.build_rate_sheet(
        filter_valid_rates(tables.raw())
    ),
    "rebased_rates": lambda tables: conversion.rebase_rates(
        filter_valid_rates(tables.raw()), RETIRED_BASE
    ),
    "calendar_filled_rates": lambda tables: conversion.forward_fill_rates(
        tables.series()
    ),
    "convert_amounts_asof": lambda tables: conversion.convert_events(
        tables.landed("events"), tables.series()
    ),
    "conversion_routes": lambda tables: network.find_shortest_routes(
        tables.series(), HOME_BASE
    ),
    # Audits, data quality and maintenance
    "base_counts": lambda tables: count_rows_by_base(tables.raw()),
    "load_counts": lambda tables: audits.count_loaded_rows(tables.raw()),
    "load_run_audit": lambda tables: audits.audit_runs(
        tables.landed("load_runs"),
        audits.summarize_run_days(
            parse_daily_responses(tables.landed("daily_payloads"))
        ),
    ),
    "payload_reconciliation": lambda tables: audits.reconcile_rates(
        extract_range_rates(parse_range_responses(tables.landed("range_payloads"))),
        tables.raw(),
    ),
    "dq_incoming_summary": lambda tables: suite.check_incoming(tables.landed()),
    "missing_trading_days": lambda tables: plausibility.find_gaps(tables.raw()),
    "rate_spikes": lambda tables: plausibility.find_spikes(tables.series()),
    "triangular_consistency": lambda tables: plausibility.find_triangulation_mismatches(
        tables.series()
    ),
    "source_freshness": lambda tables: upkeep.check_freshness(tables.raw()),
    "refetch_requests": lambda tables: upkeep.build_gap_requests(tables.raw()),
    "currency_list_coverage": lambda tables: upkeep.check_currency_list_coverage(
        tables.staged(), tables.currency_list()
    ),
    # Daily series analytics
    "period_bars": lambda tables: periods.resample_ohlc(
        tables.series(weight=len(periods.BAR_GRAINS))
    ),
    "month_end_performance": lambda tables: periods.compute_month_end_changes(
        tables.series()
    ),
    "trend_streaks": lambda tables: trends.find_streaks(tables.series()),
    "moving_average_crossovers": lambda tables: trends.find_crossovers(tables.series()),
    "currency_strength_index": lambda tables: trends.compute_strength_index(
        tables.series()
    ),
    "rolling_return_volatility": lambda tables: risk.compute_annualised_volatility(
        tables.series()
    ),
    "ewma_rate_volatility": lambda tables: risk.compute_ewma(tables.series()),
    "max_drawdown": lambda tables: risk.compute_max_drawdown(tables.series()),
    "value_at_risk": lambda tables: risk.compute_month_end_risk(tables.series()),
    "benchmark_beta": lambda tables: risk.compute_yearly_beta(tables.series()),
    "peg_blocs": lambda tables: network.find_pegged_blocs(tables.series()),
    "arbitrage_round_trips": lambda tables: network.find_best_round_trips(
        tables.series(), HOME_BASE
    ),
    "approx_region_quantiles": lambda tables: sketches.estimate_quantiles_by_region(
        tables.staged(), tables.currency_list()
    ),
    # Fetch-level analytics
    "intraday_rolling_measures": lambda tables: fetch_history.measures_per_fetch(
        tables.fetches()
    ),
    "rate_revision_history": lambda tables: fetch_history.revision_history(
        tables.fetches()
    ),
    "rates_as_known": lambda tables: fetch_history.get_month_end_snapshots(
        get_accepted_fetches(tables.raw()).unionByName(tables.fetches())
    ),
    "approx_distinct_coverage": lambda tables: sketches.estimate_distinct_counts(
        tables.fetches()
    ),
    "approx_busiest_pairs": lambda tables: sketches.get_top_pairs_by_fetch_count(
        tables.landed()
    ),
    # Machine learning models
    "approx_similar_currencies": lambda tables: neighbours.find_similar_currencies(
        get_histories_for_base(tables.series())
    ),
    "return_factors": lambda tables: factors.store_factors(
        tables.warehouse, get_histories_for_base(tables.series())
    ),
    "forecast_next_rate": lambda tables: next_day.evaluate_forecasts(
        tables.warehouse, tables.series()
    ).predictions,
    "predict_next_trend": lambda tables: next_day.evaluate_trends(
        tables.warehouse, tables.series()
    ).predictions,
    "cluster_pairs": lambda tables: clusters.cluster_by_traits(
        clusters.compute_pair_features(tables.series())
    ),
    "garch_volatility": lambda tables: garch.fit_garch(
        get_trainable_histories(tables.series())
    ),
    "volatility_regimes": lambda tables: regimes.find_regimes(tables.series()),
    "learned_quote_anomalies": lambda tables: anomalies.score_fetches(
        tables.landed(), tables.raw()
    ),
}

STREAMS: dict[str, Callable[[InputTables], StreamJob]] = {
    "payload_upsert": lambda tables: loads.upsert_responses(
        tables.warehouse,
        tables.streamed("daily_payloads"),
        lambda: tables.landed("load_runs"),
    ),
    "fetch_health": lambda tables: loads.fetch_health(
        tables.warehouse, tables.streamed("daily_payloads")
    ),
    "new_rates": lambda tables: loads.insert_new_rates(
        tables.warehouse, tables.streamed(), tables.raw
    ),
    "latest_rates": lambda tables: closes.stream_latest_closes(
        tables.warehouse, tables.streamed()
    ),
    "monthly_summary": lambda tables: closes.stream_month_to_date(
        tables.warehouse, tables.streamed()
    ),
    "rolling_measures": lambda tables: closes.stream_daily_measures(
        tables.warehouse, tables.streamed()
    ),
    "hourly_bars": lambda tables: intraday.hourly_bars(
        tables.warehouse, tables.streamed()
    ),
    "cross_rates": lambda tables: intraday.stream_hourly_cross_rates(
        tables.warehouse, tables.streamed()
    ),
    "fetch_sessions": lambda tables: intraday.fetch_sessions(
        tables.warehouse, tables.streamed()
    ),
    "range_breakouts": lambda tables: alerts.range_breakouts(
        tables.warehouse, tables.streamed(), tables.series()
    ),
}
