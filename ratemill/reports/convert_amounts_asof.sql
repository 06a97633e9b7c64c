-- uses: daily_series
WITH offers AS (
    SELECT rate_date, target_currency AS code, exchange_rate, 1 AS choice FROM daily_series WHERE base_currency = 'USD'
    UNION ALL
    SELECT rate_date, base_currency, 1 / exchange_rate, 2 FROM daily_series WHERE target_currency = 'USD'
),
quotes AS (
    SELECT DISTINCT ON (rate_date, code) * FROM offers ORDER BY choice
),
amounts AS (
    SELECT event_id, ts, value AS amount, unnest(['EUR', 'INR', 'GBP']) AS currency_code FROM events
)
SELECT amounts.*, rate_date, exchange_rate, amount * exchange_rate AS converted_amount
FROM amounts ASOF LEFT JOIN quotes ON currency_code = code AND ts::DATE >= rate_date
