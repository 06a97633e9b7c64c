SELECT
    * EXCLUDE (base, target),
    CASE
        WHEN rate_date IS NULL THEN 'null_date'
        WHEN nullif(base, '') IS NULL OR nullif(target, '') IS NULL THEN 'missing_code'
        WHEN base = target THEN 'self_pair'
        WHEN exchange_rate IS NULL THEN 'null_rate'
        WHEN NOT isfinite(exchange_rate) THEN 'not_finite'
        WHEN exchange_rate <= 0 THEN 'not_positive'
    END AS reason
FROM (
    SELECT *, upper(trim(base_currency, ' ')) AS base, upper(trim(target_currency, ' ')) AS target FROM incoming_rates
)
WHERE reason IS NOT NULL
