-- uses: stg_fx_rates
SELECT
    code AS currency_code, count(rate_date) AS mentions, max(rate_date) AS last_rate_date, count(spelled) AS entries,
    count(*) FILTER (spelled = code) AS exact_entries,
    CASE
        WHEN mentions = 0 THEN 'unused'
        WHEN entries = 0 THEN 'unlisted'
        WHEN exact_entries = 0 THEN 'misspelled'
        WHEN exact_entries = 1 THEN 'described'
        ELSE 'repeated'
    END AS status
FROM (
    SELECT unnest([base_currency, target_currency]) AS code, rate_date FROM stg_fx_rates
    UNION ALL BY NAME
    SELECT upper(trim(currency_code, ' ')) AS code, currency_code AS spelled FROM currency_meta
)
WHERE code IS NOT NULL
GROUP BY code
