-- uses: daily_series
WITH troughs AS (
    SELECT DISTINCT ON (base_currency, target_currency)
        base_currency, target_currency, rate_date AS trough,
        max(exchange_rate) OVER (PARTITION BY base_currency, target_currency ORDER BY rate_date) AS peak,
        (peak - exchange_rate) / peak AS max_drawdown
    FROM daily_series
    ORDER BY max_drawdown DESC, rate_date
)
SELECT
    base_currency, target_currency, max_drawdown,
    min(rate_date) FILTER (max_drawdown > 0 AND exchange_rate = peak) AS peak_date,
    min(trough) FILTER (max_drawdown > 0) AS trough_date,
    min(rate_date) FILTER (max_drawdown > 0 AND rate_date > trough AND exchange_rate >= peak) AS recovery_date
FROM troughs JOIN daily_series USING (base_currency, target_currency)
GROUP BY ALL
