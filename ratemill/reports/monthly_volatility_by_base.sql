-- uses: kpi_monthly_summary
SELECT
    rate_month, base_currency, count(*) AS pairs,
    avg(monthly_range) AS avg_monthly_range,
    max(monthly_range) AS max_monthly_range,
    avg(100 * monthly_range / avg_rate) FILTER (avg_rate > 0) AS avg_range_pct,
    first(target_currency ORDER BY monthly_range DESC, target_currency) AS widest_target
FROM kpi_monthly_summary
WHERE isfinite(monthly_range)
GROUP BY ALL
