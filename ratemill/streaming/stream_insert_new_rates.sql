-- uses: feed
SELECT DISTINCT ON (rate_date, base_currency, target_currency) *
FROM feed ANTI JOIN raw_fx_rates USING (rate_date, base_currency, target_currency)
ORDER BY loaded_at, exchange_rate
