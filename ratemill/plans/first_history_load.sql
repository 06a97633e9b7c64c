-- uses: cleaned_history
SELECT DISTINCT ON (rate_date, base_currency, target_currency) * FROM cleaned_history
ORDER BY loaded_at, response_id, exchange_rate DESC
