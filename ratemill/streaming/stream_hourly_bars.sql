-- uses: feed
SELECT
    base_currency, target_currency, date_trunc('hour', loaded_at) AS hour_start,
    first(exchange_rate ORDER BY loaded_at, exchange_rate) AS open_rate,
    max(exchange_rate) AS high_rate,
    min(exchange_rate) AS low_rate,
    last(exchange_rate ORDER BY loaded_at, exchange_rate) AS close_rate,
    count(*) AS fetches
FROM feed
WHERE rate_date = loaded_at::DATE
GROUP BY ALL
