-- uses: response_bodies, response_quotes
SELECT
    *,
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status = 404 THEN 'no_data'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN body IS NULL THEN 'not_json'
        WHEN json_type(body, '$.rates') IS DISTINCT FROM 'OBJECT' THEN 'bad_content'
        WHEN (payload_kind, response_id) IN (SELECT (payload_kind, response_id) FROM response_quotes WHERE NOT is_sound)
            THEN 'bad_content'
    END AS reason
FROM response_bodies
