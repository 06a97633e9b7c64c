-- uses: daily_series
WITH RECURSIVE smoothed AS (
    SELECT
        base_currency, target_currency, rate_date, observation_no,
        exchange_rate AS smoothed_rate, NULL::DOUBLE AS variance
    FROM daily_series
    WHERE observation_no = 1
    UNION ALL
    SELECT
        today.base_currency, today.target_currency, today.rate_date, today.observation_no,
        2 / 31 * exchange_rate + 29 / 31 * smoothed_rate,
        ifnull(0.06 * log_return * log_return + 0.94 * variance, log_return * log_return)
    FROM smoothed JOIN daily_series AS today
        ON today.base_currency = smoothed.base_currency AND today.target_currency = smoothed.target_currency
        AND today.observation_no = smoothed.observation_no + 1
)
SELECT base_currency, target_currency, rate_date, smoothed_rate, sqrt(variance) AS daily_volatility FROM smoothed
