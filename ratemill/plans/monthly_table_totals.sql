-- uses: fct_exchange_rates, dim_currencies, kpi_monthly_summary
SELECT table_name, rate_month, count(*) AS row_count, sum(rate) FILTER (isfinite(rate)) AS rate_sum
FROM (
    SELECT 'raw_fx_rates', date_trunc('month', rate_date)::DATE, exchange_rate FROM raw_fx_rates
    UNION ALL SELECT 'fct_exchange_rates', rate_month, exchange_rate FROM fct_exchange_rates
    UNION ALL SELECT 'dim_currencies', NULL, NULL FROM dim_currencies
    UNION ALL SELECT 'kpi_monthly_summary', rate_month, avg_rate FROM kpi_monthly_summary
) AS found (table_name, rate_month, rate)
GROUP BY ALL
