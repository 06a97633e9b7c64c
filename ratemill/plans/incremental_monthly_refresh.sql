-- uses: kpi_monthly_summary over daily_load, kpi_monthly_summary
SELECT
    rate_month, base_currency, target_currency,
    CASE
        WHEN earlier.trading_days IS NULL THEN 'inserted'
        WHEN later.trading_days IS NULL THEN 'deleted'
        ELSE 'updated'
    END AS change_type,
    later.avg_rate, later.min_rate, later.max_rate, later.monthly_range, later.trading_days, later.avg_daily_change_pct
FROM kpi_monthly_summary AS earlier
FULL JOIN kpi_monthly_summary_over_daily_load AS later USING (rate_month, base_currency, target_currency)
WHERE earlier.avg_rate IS DISTINCT FROM later.avg_rate
    OR earlier.min_rate IS DISTINCT FROM later.min_rate
    OR earlier.max_rate IS DISTINCT FROM later.max_rate
    OR earlier.monthly_range IS DISTINCT FROM later.monthly_range
    OR earlier.trading_days IS DISTINCT FROM later.trading_days
    OR earlier.avg_daily_change_pct IS DISTINCT FROM later.avg_daily_change_pct
