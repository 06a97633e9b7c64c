SELECT
    window_start, base_currency, count(*) AS responses,
    count(*) FILTER (http_status = 404) AS no_data,
    count(*) FILTER (ifnull(http_status, 0) NOT IN (200, 404)) AS errors,
    10 * errors > responses AS is_alert
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, fetched_at) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM daily_payloads
)
GROUP BY window_start, base_currency
