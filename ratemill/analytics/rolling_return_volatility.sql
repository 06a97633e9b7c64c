-- uses: daily_series
SELECT
    base_currency, target_currency, rate_date, log_return,
    if(count(log_return) OVER last_30 = 30, stddev_samp(log_return) OVER last_30 * sqrt(252), NULL) AS annual_volatility
FROM daily_series
WINDOW last_30 AS (PARTITION BY base_currency, target_currency ORDER BY rate_date ROWS 29 PRECEDING)
