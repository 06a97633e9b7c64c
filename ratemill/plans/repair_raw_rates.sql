-- uses: daily_series
SELECT rate_date, base_currency, target_currency, exchange_rate, loaded_at
FROM daily_series
WHERE base_currency <> '' AND target_currency <> '' AND base_currency <> target_currency
