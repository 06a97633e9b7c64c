-- uses: feed
WITH instants AS (
    SELECT
        rate_date, base_currency, target_currency, loaded_at, max(exchange_rate) AS rate,
        rate IS DISTINCT FROM lag(rate) OVER (
            PARTITION BY rate_date, base_currency, target_currency ORDER BY loaded_at
        ) AS is_change
    FROM feed
    GROUP BY rate_date, base_currency, target_currency, loaded_at
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (is_change) OVER (
            PARTITION BY rate_date, base_currency, target_currency ORDER BY loaded_at
        ) AS version_no
    FROM instants
)
SELECT
    rate_date, base_currency, target_currency, version_no, rate AS exchange_rate, min(loaded_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY rate_date, base_currency, target_currency ORDER BY version_no) AS valid_to,
    count(*) AS fetches
FROM numbered
GROUP BY rate_date, base_currency, target_currency, version_no, rate
