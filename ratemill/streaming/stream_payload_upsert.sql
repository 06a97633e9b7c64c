-- uses: ingest_daily_payloads
SELECT DISTINCT ON (rate_date, base_currency, target_currency) * EXCLUDE (response_id, run_id)
FROM (FROM raw_fx_rates UNION ALL BY NAME FROM ingest_daily_payloads)
ORDER BY loaded_at DESC, response_id DESC NULLS LAST
