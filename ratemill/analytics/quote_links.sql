-- uses: daily_series
SELECT rate_date, base_currency AS here, target_currency AS there, exchange_rate, false AS is_reversed FROM daily_series
UNION ALL
SELECT rate_date, target_currency, base_currency, exchange_rate, true FROM daily_series
