-- uses: judged_responses, response_quotes
SELECT response_id, rate_date, base_currency, target_currency, exchange_rate, fetched_at AS loaded_at
FROM judged_responses JOIN response_quotes USING (payload_kind, response_id)
WHERE payload_kind = 'range' AND reason IS NULL AND target_currency <> base_currency
