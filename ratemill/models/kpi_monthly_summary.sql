-- uses: fct_exchange_rates
-- The means are taken in whole numbers: rates in units of 1e-22, changes in units of 1e-4.
SELECT
    rate_month, year_num, month_num, currency_pair, base_currency, target_currency,
    if(
        high < 1e12,
        ((2 * rate_units + rates * 10000000000000000::HUGEINT) // (rates * 20000000000000000::HUGEINT))::DOUBLE / 1e6,
        round(plain_rate, 6)
    ) AS avg_rate,
    round(low, 6) AS min_rate,
    round(high, 6) AS max_rate,
    round(high - low, 6) AS monthly_range,
    trading_days,
    if(
        widest_change < 1e12,
        (sign(change_units) * ((2 * abs(change_units) + changes) // (2 * changes)))::DOUBLE / 1e4,
        round(plain_change, 4)
    ) AS avg_daily_change_pct
FROM (
    SELECT
        rate_month, year_num, month_num, currency_pair, base_currency, target_currency,
        count(*) AS rates,
        sum(replace(try_cast(exchange_rate::VARCHAR AS DECIMAL(34, 22))::VARCHAR, '.', '')::HUGEINT) AS rate_units,
        avg(exchange_rate) AS plain_rate,
        min(exchange_rate) AS low,
        max(exchange_rate) AS high,
        count(DISTINCT rate_date) AS trading_days,
        count(daily_change_pct) AS changes,
        sum(try_cast(round(daily_change_pct * 1e4) AS BIGINT)) AS change_units,
        avg(daily_change_pct) AS plain_change,
        max(abs(daily_change_pct)) AS widest_change
    FROM fct_exchange_rates
    GROUP BY ALL
)
