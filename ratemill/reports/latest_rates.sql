-- uses: daily_series
SELECT DISTINCT ON (base_currency, target_currency)
    base_currency, target_currency, concat(base_currency, '/', target_currency) AS currency_pair,
    rate_date, exchange_rate, loaded_at, previous_rate,
    ((SELECT max(rate_date) FROM daily_series) - rate_date)::INTEGER AS days_behind
FROM daily_series
ORDER BY rate_date DESC
