-- uses: judged_responses
SELECT payload_kind, response_id, base_currency, http_status, reason FROM judged_responses WHERE reason IS NOT NULL
