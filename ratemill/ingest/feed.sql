SELECT DISTINCT *
FROM (
    SELECT * REPLACE (
        upper(trim(base_currency, ' ')) AS base_currency, upper(trim(target_currency, ' ')) AS target_currency
    )
    FROM incoming_rates
)
WHERE rate_date IS NOT NULL
    AND length(base_currency) > 0 AND length(target_currency) > 0 AND base_currency <> target_currency
    AND isfinite(exchange_rate) AND exchange_rate > 0
