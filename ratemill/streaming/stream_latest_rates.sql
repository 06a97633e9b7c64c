-- uses: feed_closes
SELECT DISTINCT ON (base_currency, target_currency)
    base_currency, target_currency, rate_date, exchange_rate, loaded_at,
    lag(exchange_rate) OVER (PARTITION BY base_currency, target_currency ORDER BY rate_date) AS prev_day_rate,
    (exchange_rate - prev_day_rate) / prev_day_rate * 100 AS change_pct
FROM feed_closes
ORDER BY rate_date DESC
