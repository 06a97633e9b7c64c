-- uses: feed, stg_fx_rates
WITH pooled AS (
    FROM feed
    UNION ALL BY NAME
    SELECT * EXCLUDE (rate_key)
    FROM stg_fx_rates
    WHERE isfinite(exchange_rate) AND '' NOT IN (base_currency, target_currency) AND base_currency <> target_currency
),
cutoffs AS (
    SELECT DISTINCT last_day(loaded_at) + 1 AS cutoff FROM pooled
)
SELECT DISTINCT ON (cutoff, base_currency, target_currency)
    cutoff, base_currency, target_currency, rate_date, exchange_rate, loaded_at
FROM cutoffs JOIN pooled ON loaded_at < cutoff
ORDER BY rate_date DESC, loaded_at DESC, exchange_rate DESC
