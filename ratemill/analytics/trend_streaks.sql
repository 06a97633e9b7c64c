-- uses: daily_series
WITH moves AS (
    SELECT
        *,
        ['weakening', 'unchanged', 'strengthening'][sign(exchange_rate - previous_rate) + 2] AS daily_trend,
        observation_no - row_number() OVER (
            PARTITION BY base_currency, target_currency, daily_trend ORDER BY rate_date
        ) AS streak,
        max(rate_date) OVER (PARTITION BY base_currency, target_currency) AS last_date
    FROM daily_series
    WHERE observation_no > 1
)
SELECT
    base_currency, target_currency, min(rate_date) AS start_date, max(rate_date) AS end_date, daily_trend,
    count(*) AS moves, arg_min(previous_rate, rate_date) AS from_rate, arg_max(exchange_rate, rate_date) AS to_rate,
    max(rate_date) = last_date AS is_open
FROM moves
GROUP BY base_currency, target_currency, daily_trend, streak, last_date
HAVING count(*) >= 5
