-- uses: daily_series
SELECT
    base_currency, target_currency, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS weekdays,
    (count(*) FILTER (day IN (SELECT rate_date FROM daily_series)))::INTEGER AS trading_days
FROM (SELECT *, previous_date + unnest(range(1, rate_date - previous_date))::INTEGER AS day FROM daily_series)
WHERE isodow(day) <= 5
GROUP BY base_currency, target_currency, rate_date
