-- uses: fct_exchange_rates
SELECT rate_date, currency_pair, exchange_rate, rolling_30d_avg, vs_30d_avg_label
FROM fct_exchange_rates
WHERE (SELECT max(rate_date) FROM fct_exchange_rates) - rate_date < 90
