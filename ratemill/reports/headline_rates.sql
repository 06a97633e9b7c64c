-- uses: daily_series
WITH legs AS (
    SELECT rate_date, eur.exchange_rate AS eur_usd, inr.exchange_rate AS inr_usd
    FROM daily_series AS eur JOIN daily_series AS inr USING (rate_date, target_currency)
    WHERE target_currency = 'USD' AND eur.base_currency = 'EUR' AND inr.base_currency = 'INR'
),
headlines (rate_date, currency_pair, exchange_rate, derivation) AS (
    SELECT rate_date, 'EUR/USD', eur_usd, 'quoted' FROM legs
    UNION ALL SELECT rate_date, 'USD/INR', 1 / inr_usd, 'inverse' FROM legs
    UNION ALL SELECT rate_date, 'EUR/INR', eur_usd / inr_usd, 'cross' FROM legs
)
SELECT *, rate_date = max(rate_date) OVER () AS is_latest FROM headlines
