-- uses: fct_exchange_rates over merge_rate_corrections
SELECT *
FROM fct_exchange_rates_over_merge_rate_corrections AS fact
WHERE rate_date >= (
    SELECT min(rate_date)
    FROM merge_rate_corrections
    WHERE merge_action <> 'kept' AND base_currency = fact.base_currency AND target_currency = fact.target_currency
)
