-- uses: feed, daily_series
WITH ranges AS (
    SELECT
        base_currency AS base, target_currency AS target, rate_date AS observed_on,
        min(exchange_rate) OVER last_30 AS range_low, max(exchange_rate) OVER last_30 AS range_high
    FROM daily_series
    WINDOW last_30 AS (PARTITION BY base_currency, target_currency ORDER BY rate_date ROWS 29 PRECEDING)
)
SELECT feed.*, if(exchange_rate > range_high, 'above', 'below') AS side, range_low, range_high
FROM feed ASOF JOIN ranges ON base_currency = base AND target_currency = target AND rate_date > observed_on
WHERE exchange_rate > range_high * 1.05 OR exchange_rate < range_low * 0.95
