-- uses: daily_series
SELECT
    base_currency, target_currency, grain, date_trunc(grain, rate_date)::DATE AS period_start,
    arg_min(exchange_rate, rate_date) AS open_rate, max(exchange_rate) AS high_rate, min(exchange_rate) AS low_rate,
    arg_max(exchange_rate, rate_date) AS close_rate, avg(exchange_rate) AS avg_rate, count(*) AS observations
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM daily_series)
GROUP BY ALL
