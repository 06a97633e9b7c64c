-- uses: ingest_range_payloads
SELECT * REPLACE (
    upper(trim(base_currency, ' ')) AS base_currency, upper(trim(target_currency, ' ')) AS target_currency
)
FROM ingest_range_payloads
