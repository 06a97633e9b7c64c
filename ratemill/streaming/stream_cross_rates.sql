-- uses: stream_hourly_bars
SELECT
    hour_start, target_currency AS via_currency, eur.close_rate AS eur_rate, inr.close_rate AS inr_rate,
    eur_rate / inr_rate AS eur_inr_rate
FROM stream_hourly_bars AS eur JOIN stream_hourly_bars AS inr USING (hour_start, target_currency)
WHERE eur.base_currency = 'EUR' AND inr.base_currency = 'INR'
