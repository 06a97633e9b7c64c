-- uses: int_fx_enriched
SELECT
    rate_key, rate_date, rate_month, rate_year, year_num, month_num, base_currency, target_currency,
    concat(base_currency, '/', target_currency) AS currency_pair,
    exchange_rate, prev_day_rate, rolling_7d_avg, rolling_30d_avg, rolling_30d_max, rolling_30d_min,
    round(step, 6) + 0.0 AS daily_change,
    round(step / prev_day_rate * 100, 4) + 0.0 AS daily_change_pct,
    round(spread, 6) AS volatility_30d_range,
    if(
        exchange_rate = rolling_30d_avg OR (isfinite(gap) AND gap <= 1e-12 * greatest(exchange_rate, rolling_30d_avg)),
        'at_average',
        if(exchange_rate > rolling_30d_avg, 'above_average', 'below_average')
    ) AS vs_30d_avg_label,
    CASE direction WHEN 1 THEN 'strengthening' WHEN -1 THEN 'weakening' WHEN 0 THEN 'unchanged' ELSE 'no_data' END
        AS daily_trend,
    loaded_at
FROM (
    SELECT
        *,
        exchange_rate - prev_day_rate AS step,
        (exchange_rate > prev_day_rate)::INTEGER - (exchange_rate < prev_day_rate)::INTEGER AS direction,
        rolling_30d_max - rolling_30d_min AS spread,
        abs(exchange_rate - rolling_30d_avg) AS gap
    FROM int_fx_enriched
)
