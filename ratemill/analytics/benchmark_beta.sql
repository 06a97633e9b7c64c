-- uses: daily_series
SELECT
    pair.base_currency, pair.target_currency, year(rate_date) AS year_num, count(*) AS matches,
    covar_pop(pair.log_return, market.log_return) / nullif(var_pop(market.log_return), 0) AS beta,
    covar_pop(pair.log_return, market.log_return)
        / nullif(stddev_pop(pair.log_return) * stddev_pop(market.log_return), 0) AS correlation
FROM daily_series AS pair JOIN daily_series AS market USING (previous_date, rate_date)
WHERE market.base_currency = 'EUR' AND market.target_currency = 'USD'
GROUP BY ALL
HAVING matches >= 20
