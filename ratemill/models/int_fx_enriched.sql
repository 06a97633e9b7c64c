-- uses: stg_fx_rates
-- Each row carries the list of its pair's last 30 rates, newest first, and every measure is read off that list.
SELECT
    rate_key, rate_date, base_currency, target_currency, exchange_rate, loaded_at,
    recent[2] AS prev_day_rate,
    list_avg(recent[1:7]) AS rolling_7d_avg,
    list_avg(recent) AS rolling_30d_avg,
    list_max(recent) AS rolling_30d_max,
    list_min(recent) AS rolling_30d_min,
    make_date(year(rate_date), month(rate_date), 1) AS rate_month,
    make_date(year(rate_date), 1, 1) AS rate_year,
    year(rate_date) AS year_num,
    month(rate_date) AS month_num
FROM (
    SELECT *, list_reverse(list(exchange_rate) OVER last_30) AS recent
    FROM stg_fx_rates
    WINDOW last_30 AS (
        PARTITION BY base_currency, target_currency ORDER BY rate_date, loaded_at, exchange_rate ROWS 29 PRECEDING
    )
)
