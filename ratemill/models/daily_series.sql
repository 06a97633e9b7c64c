SELECT
    *,
    lag(rate_date) OVER by_date AS previous_date,
    lag(exchange_rate) OVER by_date AS previous_rate,
    ln(exchange_rate / lag(exchange_rate) OVER by_date) AS log_return,
    row_number() OVER by_date AS observation_no
FROM (
    SELECT DISTINCT ON (1, 2, 3)
        rate_date, upper(trim(base_currency, ' ')), upper(trim(target_currency, ' ')), exchange_rate, loaded_at
    FROM raw_fx_rates
    WHERE isfinite(exchange_rate) AND exchange_rate > 0
    ORDER BY loaded_at DESC, exchange_rate DESC
) AS kept (rate_date, base_currency, target_currency, exchange_rate, loaded_at)
WINDOW by_date AS (PARTITION BY base_currency, target_currency ORDER BY rate_date)
