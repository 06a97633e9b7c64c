-- uses: stg_fx_rates, fct_exchange_rates, dim_currencies
WITH suspects (table_name, column_name, test_name, failing_value) AS (
    SELECT 'stg_fx_rates', 'rate_key', 'unique', rate_key FROM stg_fx_rates
    UNION ALL SELECT 'fct_exchange_rates', 'rate_key', 'unique', rate_key FROM fct_exchange_rates
    UNION ALL SELECT 'dim_currencies', 'currency_code', 'unique', currency_code FROM dim_currencies
    UNION ALL SELECT 'raw_fx_rates', 'base_currency', 'accepted_values', base_currency FROM raw_fx_rates
        WHERE base_currency NOT IN ('EUR', 'USD', 'INR')
    UNION ALL SELECT 'stg_fx_rates', 'base_currency', 'accepted_values', base_currency FROM stg_fx_rates
        WHERE base_currency NOT IN ('EUR', 'USD', 'INR')
    UNION ALL SELECT 'fct_exchange_rates', 'base_currency', 'accepted_values', base_currency FROM fct_exchange_rates
        WHERE base_currency NOT IN ('EUR', 'USD', 'INR')
    UNION ALL SELECT 'fct_exchange_rates', 'daily_trend', 'accepted_values', daily_trend FROM fct_exchange_rates
        WHERE daily_trend NOT IN ('strengthening', 'weakening', 'unchanged', 'no_data')
    UNION ALL SELECT 'fct_exchange_rates', 'vs_30d_avg_label', 'accepted_values', vs_30d_avg_label
        FROM fct_exchange_rates WHERE vs_30d_avg_label NOT IN ('above_average', 'below_average', 'at_average')
)
SELECT *, count(*) AS row_count
FROM suspects
WHERE failing_value IS NOT NULL
GROUP BY ALL
HAVING test_name = 'accepted_values' OR row_count > 1
