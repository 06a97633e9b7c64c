-- uses: daily_series
SELECT
    direct.rate_date, direct.base_currency, direct.target_currency, direct.exchange_rate,
    to_usd.exchange_rate * from_usd.exchange_rate AS implied_rate,
    direct.exchange_rate / implied_rate AS ratio
FROM daily_series AS direct
JOIN daily_series AS to_usd
    ON to_usd.rate_date = direct.rate_date AND to_usd.base_currency = direct.base_currency
JOIN daily_series AS from_usd
    ON from_usd.rate_date = direct.rate_date AND from_usd.target_currency = direct.target_currency
WHERE to_usd.target_currency = 'USD' AND from_usd.base_currency = 'USD'
    AND 'USD' NOT IN (direct.base_currency, direct.target_currency)
    AND (ratio > 1.001 OR ratio < 0.999)
