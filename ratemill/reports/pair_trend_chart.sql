-- uses: daily_series
WITH requests (base, target, first_day, last_day) AS (
    VALUES
        ('EUR', 'USD', DATE '2025-01-01', DATE '2025-06-30'), ('USD', 'INR', DATE '2024-01-01', DATE '2024-12-31'),
        ('EUR', 'INR', DATE '2025-06-01', DATE '2025-12-31'), ('GBP', 'USD', DATE '2024-02-01', DATE '2024-06-30')
),
legs AS (
    SELECT DISTINCT ON (rate_date, base, target) * FROM (
        SELECT rate_date, base_currency, target_currency, exchange_rate, 'quoted', 1 FROM daily_series
        UNION ALL SELECT rate_date, target_currency, base_currency, 1 / exchange_rate, 'inverse', 2 FROM daily_series
    ) AS ways (rate_date, base, target, exchange_rate, derivation, preference)
    ORDER BY preference
),
rates AS (
    SELECT DISTINCT ON (rate_date, base, target) * FROM requests JOIN (
        FROM legs
        UNION ALL SELECT rate_date, there.base, onward.target, there.exchange_rate * onward.exchange_rate, 'cross', 3
        FROM legs AS there JOIN legs AS onward USING (rate_date)
        WHERE there.target = 'USD' AND onward.base = 'USD' AND onward.target IN (SELECT target FROM requests)
    ) USING (base, target)
    ORDER BY preference
)
SELECT
    base || '/' || target AS currency_pair, rate_date, exchange_rate, derivation,
    avg(exchange_rate) OVER (PARTITION BY base, target ORDER BY rate_date ROWS 29 PRECEDING) AS rolling_30d_avg
FROM rates
QUALIFY rate_date BETWEEN first_day AND last_day
