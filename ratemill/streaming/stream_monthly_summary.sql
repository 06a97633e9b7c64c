-- uses: feed_closes
SELECT
    date_trunc('month', rate_date)::DATE AS rate_month, base_currency, target_currency, count(*) AS trading_days,
    avg(exchange_rate) AS avg_rate, min(exchange_rate) AS min_rate, max(exchange_rate) AS max_rate
FROM feed_closes
GROUP BY ALL
