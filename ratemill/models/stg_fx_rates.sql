SELECT *, strftime(rate_date, '%Y-%m-%d') || '_' || base_currency || '_' || target_currency AS rate_key
FROM (
    SELECT * REPLACE (
        upper(trim(base_currency, ' ')) AS base_currency, upper(trim(target_currency, ' ')) AS target_currency
    )
    FROM raw_fx_rates
)
WHERE rate_date IS NOT NULL AND (exchange_rate > 0 OR isnan(exchange_rate))
