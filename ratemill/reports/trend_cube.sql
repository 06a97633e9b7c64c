-- uses: fct_exchange_rates, listed_regions
SELECT
    rate_month, base_currency, region, count(*) AS rate_rows,
    count(DISTINCT (base_currency, target_currency)) AS pairs,
    count(*) FILTER (daily_trend = 'strengthening') AS strengthening,
    count(*) FILTER (daily_trend = 'weakening') AS weakening,
    count(*) FILTER (daily_trend = 'unchanged') AS unchanged,
    count(*) FILTER (daily_trend = 'no_data') AS no_data,
    count(*) FILTER (vs_30d_avg_label = 'above_average') AS above_average,
    count(*) FILTER (vs_30d_avg_label = 'below_average') AS below_average
FROM (
    SELECT *, ifnull(listed_region, 'Unknown') AS region
    FROM fct_exchange_rates LEFT JOIN listed_regions USING (target_currency)
)
GROUP BY CUBE (rate_month, base_currency, region)
HAVING rate_rows > 0
