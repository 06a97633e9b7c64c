-- uses: daily_series
WITH calendar AS (
    SELECT
        base_currency, target_currency,
        unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM daily_series
    GROUP BY base_currency, target_currency
)
SELECT calendar.*, exchange_rate, rate_date AS source_date, (calendar_date - rate_date)::INTEGER AS age_days
FROM calendar ASOF JOIN daily_series AS observed
    ON calendar.base_currency = observed.base_currency AND calendar.target_currency = observed.target_currency
    AND calendar_date >= rate_date
