SELECT *, if(json_type(try_cast(payload AS JSON)) = 'OBJECT', try_cast(payload AS JSON), NULL) AS body
FROM (
    SELECT 'range' AS payload_kind, * FROM range_payloads
    UNION ALL BY NAME
    SELECT 'daily' AS payload_kind, * FROM daily_payloads
)
