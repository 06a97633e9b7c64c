-- uses: feed_closes
SELECT
    base_currency, target_currency, rate_date, exchange_rate,
    lag(exchange_rate) OVER by_date AS prev_day_rate,
    avg(exchange_rate) OVER (by_date ROWS 6 PRECEDING) AS rolling_7d_avg,
    avg(exchange_rate) OVER (by_date ROWS 29 PRECEDING) AS rolling_30d_avg,
    max(exchange_rate) OVER (by_date ROWS 29 PRECEDING) AS rolling_30d_max,
    min(exchange_rate) OVER (by_date ROWS 29 PRECEDING) AS rolling_30d_min
FROM feed_closes
WINDOW by_date AS (PARTITION BY base_currency, target_currency ORDER BY rate_date)
