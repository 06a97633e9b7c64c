WITH pairs AS (
    SELECT
        upper(trim(base_currency, ' ')) AS base, upper(trim(target_currency, ' ')) AS target,
        max(rate_date) AS last_date, max(loaded_at) AS last_load, max(max(rate_date)) OVER () AS due
    FROM raw_fx_rates
    WHERE isfinite(exchange_rate) AND exchange_rate > 0
    GROUP BY base, target
),
lags AS (
    SELECT *, len([days FOR days IN range(1, due - last_date + 1) IF isodow(last_date + days::INTEGER) <= 5]) AS lag
    FROM pairs
)
SELECT
    base AS base_currency, max(last_date) AS last_rate_date, max(last_load) AS last_loaded_at, count(*) AS pairs,
    count(*) FILTER (lag > 0) AS lagging_pairs, min(lag)::INTEGER AS weekdays_behind,
    CASE
        WHEN min(lag) > 3 THEN 'stale' WHEN min(lag) > 0 THEN 'late' WHEN max(lag) > 0 THEN 'partial' ELSE 'fresh'
    END AS status
FROM lags
GROUP BY base
