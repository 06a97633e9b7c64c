-- uses: kpi_monthly_summary, dim_currencies
SELECT
    rate_month, currency_pair, base.currency_name AS base_name, target.currency_name AS target_name,
    target.region AS target_region, target.currency_symbol AS target_symbol,
    target.is_major_currency AS target_is_major, avg_rate, trading_days, avg_daily_change_pct
FROM kpi_monthly_summary
JOIN dim_currencies AS base ON base.currency_code = base_currency
JOIN dim_currencies AS target ON target.currency_code = target_currency
