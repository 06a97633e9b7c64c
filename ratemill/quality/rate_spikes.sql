-- uses: daily_series
SELECT
    rate_date, base_currency, target_currency, exchange_rate,
    quantile_disc(exchange_rate, 0.5) OVER nearby AS local_median,
    exchange_rate / local_median AS ratio
FROM daily_series
WINDOW nearby AS (
    PARTITION BY base_currency, target_currency ORDER BY rate_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING
)
QUALIFY count(*) OVER nearby >= 5 AND (ratio > 1.05 OR ratio < 0.95)
