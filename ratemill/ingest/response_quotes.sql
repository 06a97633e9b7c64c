-- uses: response_bodies
-- One row per response, date and code. A date without codes keeps one row, so that it can still be judged.
WITH days AS (
    SELECT payload_kind, response_id, day.key AS date_text, arg_max(day.value, day.id) AS quotes
    FROM response_bodies, json_each(body, '$.rates') AS day
    WHERE payload_kind = 'range'
    GROUP BY ALL
    UNION ALL
    SELECT payload_kind, response_id, body ->> '$.date', body -> '$.rates'
    FROM response_bodies
    WHERE payload_kind = 'daily'
),
quotes AS (
    SELECT payload_kind, response_id, date_text, quote.key AS target_currency, arg_max(quote.value, quote.id) AS rate
    FROM days, json_each(quotes) AS quote
    GROUP BY ALL
)
SELECT
    payload_kind,
    response_id,
    if(regexp_full_match(date_text, '\d{4}-\d\d-\d\d'), try_cast(date_text AS DATE), NULL) AS rate_date,
    target_currency,
    try_cast(rate ->> '$' AS DOUBLE) AS exchange_rate,
    (
        rate_date IS NOT NULL AND json_type(days.quotes) = 'OBJECT'
        AND (target_currency IS NULL OR isfinite(exchange_rate))
    ) IS TRUE AS is_sound
FROM days LEFT JOIN quotes USING (payload_kind, response_id, date_text)
