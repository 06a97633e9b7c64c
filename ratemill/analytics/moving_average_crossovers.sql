-- uses: daily_series
WITH means AS (
    SELECT
        *,
        avg(exchange_rate) OVER (by_date ROWS 6 PRECEDING) AS fast,
        avg(exchange_rate) OVER (by_date ROWS 29 PRECEDING) AS slow
    FROM daily_series
    WINDOW by_date AS (PARTITION BY base_currency, target_currency ORDER BY rate_date)
)
SELECT
    base_currency, target_currency, rate_date, if(fast > slow, 'above', 'below') AS side,
    fast AS rolling_7d_avg, slow AS rolling_30d_avg
FROM means
WHERE observation_no >= 30 AND abs(fast - slow) > 1e-12 * greatest(fast, slow)
QUALIFY side <> lag(side) OVER (PARTITION BY base_currency, target_currency ORDER BY rate_date)
