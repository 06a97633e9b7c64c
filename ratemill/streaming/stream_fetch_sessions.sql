-- uses: feed
WITH pauses AS (
    SELECT *, loaded_at - lag(loaded_at) OVER (PARTITION BY base_currency, target_currency ORDER BY loaded_at) AS pause
    FROM feed
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (
            PARTITION BY base_currency, target_currency ORDER BY loaded_at
        ) AS session_no
    FROM pauses
)
SELECT
    base_currency, target_currency, min(loaded_at) AS session_start, max(loaded_at) AS session_end,
    count(*) AS fetches, count(*) FILTER (rate_date < loaded_at::DATE) AS corrections
FROM numbered
GROUP BY base_currency, target_currency, session_no
