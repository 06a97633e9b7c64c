WITH staged AS (
    SELECT
        rate_date,
        upper(trim(base_currency, ' ')) AS base,
        strftime(rate_date, '%Y-%m-%d') || '_' || base || '_' || upper(trim(target_currency, ' ')) AS rate_key
    FROM incoming_rates
    WHERE rate_date IS NOT NULL AND (exchange_rate > 0 OR isnan(exchange_rate))
),
outcomes (layer, column_name, test_name, checked_rows, failures) AS (
    SELECT 'source', 'rate_date', 'not_null', count(*), count(*) - count(rate_date) FROM incoming_rates
    UNION ALL
    SELECT 'source', 'base_currency', 'not_null', count(*), count(*) - count(base_currency) FROM incoming_rates
    UNION ALL
    SELECT 'source', 'target_currency', 'not_null', count(*), count(*) - count(target_currency) FROM incoming_rates
    UNION ALL
    SELECT 'source', 'exchange_rate', 'not_null', count(*), count(*) - count(exchange_rate) FROM incoming_rates
    UNION ALL
    SELECT 'source', 'base_currency', 'accepted_values', count(*),
        count(DISTINCT base_currency) FILTER (base_currency NOT IN ('EUR', 'USD', 'INR'))
    FROM incoming_rates
    UNION ALL
    SELECT 'staging', 'rate_date', 'not_null', count(*), count(*) - count(rate_date) FROM staged
    UNION ALL
    SELECT 'staging', 'base_currency', 'not_null', count(*), count(*) - count(base) FROM staged
    UNION ALL
    SELECT 'staging', 'rate_key', 'not_null', count(*), count(*) - count(rate_key) FROM staged
    UNION ALL
    SELECT 'staging', 'base_currency', 'accepted_values', count(*),
        count(DISTINCT base) FILTER (base NOT IN ('EUR', 'USD', 'INR'))
    FROM staged
    UNION ALL
    SELECT 'staging', 'rate_key', 'unique', count(*), count(DISTINCT rate_key) FILTER (copies > 1)
    FROM (SELECT rate_key, count(*) OVER (PARTITION BY rate_key) AS copies FROM staged)
)
SELECT *, failures = 0 AS passed FROM outcomes
