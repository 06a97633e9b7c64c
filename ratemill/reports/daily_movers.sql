-- uses: fct_exchange_rates
SELECT
    rate_date,
    if(daily_change_pct > 0, 'gainer', 'loser') AS side,
    (row_number() OVER (
        PARTITION BY rate_date, side ORDER BY abs(daily_change_pct) DESC, currency_pair, exchange_rate
    ))::INTEGER AS mover_rank,
    currency_pair, exchange_rate, daily_change_pct,
    rate_date = (SELECT max(rate_date) FROM fct_exchange_rates) AS is_latest
FROM fct_exchange_rates
WHERE isfinite(daily_change_pct) AND daily_change_pct <> 0
QUALIFY mover_rank <= 10
