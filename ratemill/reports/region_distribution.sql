-- uses: stg_fx_rates, listed_regions
SELECT
    ifnull(listed_region, 'Unknown') AS region, count(*) AS rate_rows,
    count(DISTINCT (base_currency, target_currency)) AS pairs,
    min(exchange_rate) AS min_rate, max(exchange_rate) AS max_rate, avg(exchange_rate) AS avg_rate,
    median(exchange_rate) AS median_rate
FROM stg_fx_rates LEFT JOIN listed_regions USING (target_currency)
WHERE isfinite(exchange_rate)
GROUP BY ALL
