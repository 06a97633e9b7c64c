-- uses: daily_series
WITH RECURSIVE pegs AS (
    SELECT DISTINCT unnest([base_currency, target_currency]) AS code, unnest([target_currency, base_currency]) AS other
    FROM daily_series
    WHERE observation_no > 1 AND base_currency <> target_currency
    GROUP BY base_currency, target_currency
    HAVING count(*) >= 20 AND 10 * count(*) FILTER (exchange_rate = previous_rate) >= 9 * count(*)
),
reachable AS (
    FROM pegs
    UNION
    SELECT reachable.code, pegs.other FROM reachable JOIN pegs ON pegs.code = reachable.other
)
SELECT
    code AS currency_code, min(other) AS bloc_id, count(*) AS bloc_size,
    (SELECT count(*) FROM pegs WHERE pegs.code = reachable.code) AS direct_pegs
FROM reachable
GROUP BY code
