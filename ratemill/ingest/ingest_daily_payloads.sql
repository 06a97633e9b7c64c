-- uses: judged_responses, response_quotes
SELECT response_id, run_id, rate_date, base_currency, target_currency, exchange_rate, started_at AS loaded_at
FROM judged_responses JOIN response_quotes USING (payload_kind, response_id) JOIN load_runs USING (run_id)
WHERE payload_kind = 'daily' AND reason IS NULL AND target_currency <> base_currency
