-- uses: feed
SELECT
    base_currency, target_currency, row_number() OVER in_order AS seq_no, rate_date, loaded_at, exchange_rate,
    lag(exchange_rate) OVER in_order AS prev_rate,
    avg(exchange_rate) OVER (in_order ROWS 6 PRECEDING) AS rolling_7_avg,
    avg(exchange_rate) OVER (in_order ROWS 29 PRECEDING) AS rolling_30_avg,
    max(exchange_rate) OVER (in_order ROWS 29 PRECEDING) AS rolling_30_max,
    min(exchange_rate) OVER (in_order ROWS 29 PRECEDING) AS rolling_30_min
FROM feed
WINDOW in_order AS (PARTITION BY base_currency, target_currency ORDER BY rate_date, loaded_at, exchange_rate)
