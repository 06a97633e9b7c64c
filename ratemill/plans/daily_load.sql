-- uses: judged_responses, ingest_daily_payloads
WITH qualifying AS (
    SELECT rate_date, run_id, loaded_at
    FROM ingest_daily_payloads ANTI JOIN (FROM judged_responses WHERE reason IS NOT NULL) USING (run_id)
    GROUP BY ALL
    HAVING list_has_all(list(DISTINCT base_currency), ['EUR', 'USD', 'INR'])
),
winners AS (
    SELECT DISTINCT ON (rate_date) rate_date, run_id FROM qualifying ORDER BY loaded_at DESC, run_id DESC
)
SELECT * FROM raw_fx_rates ANTI JOIN winners USING (rate_date)
UNION ALL BY NAME (
    SELECT DISTINCT ON (rate_date, base_currency, target_currency) * EXCLUDE (response_id, run_id)
    FROM ingest_daily_payloads SEMI JOIN winners USING (rate_date, run_id)
    ORDER BY response_id DESC
)
