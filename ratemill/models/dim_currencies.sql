-- uses: stg_fx_rates
SELECT
    currency_code,
    ifnull(currency_name, currency_code) AS currency_name,
    ifnull(region, 'Unknown') AS region,
    ifnull(currency_symbol, currency_code) AS currency_symbol,
    is_major IS TRUE AS is_major_currency
FROM (SELECT DISTINCT unnest([base_currency, target_currency]) AS currency_code FROM stg_fx_rates)
LEFT JOIN currency_meta USING (currency_code)
