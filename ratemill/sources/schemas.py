"""Explicit schemas for the sources and marts. Schema inference is never used."""

RATES_SCHEMA = "rate_date date, base_currency string, target_currency string, exchange_rate double, loaded_at timestamp_ntz"

RANGE_RESPONSES_SCHEMA = """
    response_id bigint, base_currency string, start_date date, end_date date,
    http_status int, fetched_at timestamp_ntz, payload string
"""

DAILY_RESPONSES_SCHEMA = """
    response_id bigint, run_id bigint, base_currency string,
    http_status int, fetched_at timestamp_ntz, payload string
"""

LOAD_RUNS_SCHEMA = (
    "run_id bigint, requested_date date, attempt int, started_at timestamp_ntz"
)

CURRENCY_LIST_SCHEMA = "currency_code string, currency_name string, region string, currency_symbol string, is_major boolean"

TEXT_LINES_SCHEMA = "line_id bigint, line_text string"

AMOUNTS_SCHEMA = "event_id bigint, ts timestamp_ntz, value double"

FACTS_SCHEMA = """
    rate_key string, rate_date date, rate_month date, rate_year date, year_num bigint, month_num bigint,
    base_currency string, target_currency string, currency_pair string, exchange_rate double, prev_day_rate double,
    rolling_7d_avg double, rolling_30d_avg double, rolling_30d_max double, rolling_30d_min double,
    daily_change double, daily_change_pct double, volatility_30d_range double,
    vs_30d_avg_label string, daily_trend string, loaded_at timestamp_ntz
"""

CURRENCIES_SCHEMA = """
    currency_code string, currency_name string, region string, currency_symbol string, is_major_currency boolean
"""

MONTHLY_SUMMARY_SCHEMA = """
    rate_month date, year_num bigint, month_num bigint, currency_pair string, base_currency string,
    target_currency string, avg_rate double, min_rate double, max_rate double, monthly_range double,
    trading_days bigint, avg_daily_change_pct double
"""

SOURCE_SCHEMAS = {
    "raw_fx_rates": RATES_SCHEMA,
    "incoming_rates": RATES_SCHEMA,
    "range_payloads": RANGE_RESPONSES_SCHEMA,
    "daily_payloads": DAILY_RESPONSES_SCHEMA,
    "load_runs": LOAD_RUNS_SCHEMA,
    "currency_meta": CURRENCY_LIST_SCHEMA,
    "currency_csv_lines": TEXT_LINES_SCHEMA,
    "events": AMOUNTS_SCHEMA,
}

MART_SCHEMAS = {
    "fct_exchange_rates": FACTS_SCHEMA,
    "dim_currencies": CURRENCIES_SCHEMA,
    "kpi_monthly_summary": MONTHLY_SUMMARY_SCHEMA,
}
