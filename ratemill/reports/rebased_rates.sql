-- uses: daily_series
WITH quotes AS (
    SELECT rate_date, base_currency, target_currency, exchange_rate
    FROM daily_series WHERE base_currency <> target_currency
    UNION
    SELECT rate_date, base_currency, base_currency, 1 FROM daily_series
)
SELECT DISTINCT ON (rate_date, priced.target_currency)
    rate_date, priced.target_currency, base_currency AS via_currency,
    priced.exchange_rate / pound.exchange_rate AS exchange_rate
FROM quotes AS priced JOIN quotes AS pound USING (rate_date, base_currency)
WHERE base_currency IN ('EUR', 'USD', 'INR') AND pound.target_currency = 'GBP' AND priced.target_currency <> 'GBP'
ORDER BY list_position(['EUR', 'USD', 'INR'], base_currency)
