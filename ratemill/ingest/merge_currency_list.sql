-- uses: load_currency_list
WITH edition AS (
    SELECT DISTINCT ON (currency_code) * FROM load_currency_list ORDER BY line_id DESC
)
SELECT
    currency_code,
    CASE
        WHEN count(stored.currency_code) = 0 THEN 'added'
        WHEN count(edition.currency_code) = 0 THEN 'removed'
        WHEN bool_and(
            stored.currency_name IS NOT DISTINCT FROM edition.currency_name
            AND stored.region IS NOT DISTINCT FROM edition.region
            AND stored.currency_symbol IS NOT DISTINCT FROM edition.currency_symbol
            AND stored.is_major IS NOT DISTINCT FROM edition.is_major
        ) THEN 'unchanged'
        ELSE 'changed'
    END AS change_type,
    edition.currency_name, edition.region, edition.currency_symbol, edition.is_major
FROM currency_meta AS stored FULL JOIN edition USING (currency_code)
WHERE currency_code IS NOT NULL
GROUP BY ALL
