SELECT base_currency, count(*) AS row_count, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM raw_fx_rates
WHERE base_currency IS DISTINCT FROM 'GBP'
GROUP BY base_currency
