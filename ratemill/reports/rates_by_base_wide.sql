-- uses: daily_series
SELECT
    rate_date, target_currency,
    any_value(exchange_rate) FILTER (base_currency = 'EUR') AS per_eur,
    any_value(exchange_rate) FILTER (base_currency = 'USD') AS per_usd,
    any_value(exchange_rate) FILTER (base_currency = 'INR') AS per_inr
FROM daily_series
WHERE base_currency IN ('EUR', 'USD', 'INR')
GROUP BY ALL
