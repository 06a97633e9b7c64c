-- uses: ingest_range_payloads
SELECT DISTINCT ON (rate_date, base_currency, target_currency) * EXCLUDE (response_id)
FROM (FROM raw_fx_rates UNION ALL BY NAME FROM ingest_range_payloads)
ORDER BY response_id IS NOT NULL, loaded_at, response_id
