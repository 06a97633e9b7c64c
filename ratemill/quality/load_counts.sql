SELECT
    rate_date,
    count(*) AS raw_rows,
    count(*) FILTER (is_dropped) AS dropped_rows,
    count(*) FILTER (NOT is_dropped) AS staged_rows,
    count(*) FILTER (NOT is_dropped AND cleaned <> [base_currency, target_currency]) AS respelled_rows,
    count(DISTINCT cleaned) FILTER (NOT is_dropped) AS distinct_pairs,
    max(loaded_at) AS last_loaded_at,
    (SELECT count(*) FROM raw_fx_rates) AS total_rows
FROM (
    SELECT
        *,
        exchange_rate <= 0 AS is_dropped,
        [upper(trim(base_currency, ' ')), upper(trim(target_currency, ' '))] AS cleaned
    FROM raw_fx_rates
)
GROUP BY rate_date
