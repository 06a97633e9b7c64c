-- uses: daily_series
SELECT
    base_currency, rate_date, count(*) AS pairs,
    count(*) FILTER (log_return > 0) AS rising,
    count(*) FILTER (log_return < 0) AS falling,
    100 * exp(sum(avg(log_return)) OVER (PARTITION BY base_currency ORDER BY rate_date)) AS index_value
FROM daily_series
WHERE observation_no > 1
GROUP BY base_currency, rate_date
