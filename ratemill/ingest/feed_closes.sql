-- uses: feed
SELECT DISTINCT ON (rate_date, base_currency, target_currency) * FROM feed ORDER BY loaded_at DESC, exchange_rate DESC
