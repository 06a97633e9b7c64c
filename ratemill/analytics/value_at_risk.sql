-- uses: daily_series
WITH month_ends AS (
    SELECT base_currency, target_currency, max(rate_date) AS month_end, max(observation_no) AS last_no
    FROM daily_series
    GROUP BY base_currency, target_currency, date_trunc('month', rate_date)
),
histories AS (
    SELECT base_currency, target_currency, month_end, list(log_return ORDER BY log_return) AS returns
    FROM month_ends JOIN daily_series USING (base_currency, target_currency)
    WHERE observation_no BETWEEN greatest(2, last_no - 249) AND last_no
    GROUP BY ALL
)
SELECT
    base_currency, target_currency, month_end AS rate_date, len(returns)::INTEGER AS return_count,
    0 - returns[(return_count + 19) // 20] AS var_95,
    0 - list_avg(returns[:(return_count + 19) // 20]) AS shortfall_95
FROM histories
WHERE return_count >= 100
