-- uses: ingest_range_payloads
SELECT
    rate_date, base_currency, target_currency,
    if(stored.exchange_rate IS NULL, 'missing', 'differs') AS finding,
    fetched.exchange_rate AS fetched_rate, stored.exchange_rate AS stored_rate, response_id
FROM (
    SELECT DISTINCT ON (rate_date, base_currency, target_currency) *
    FROM ingest_range_payloads
    ORDER BY loaded_at DESC, response_id DESC
) AS fetched
LEFT JOIN raw_fx_rates AS stored USING (rate_date, base_currency, target_currency)
WHERE fetched.exchange_rate IS DISTINCT FROM stored.exchange_rate
