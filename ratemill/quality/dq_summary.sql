-- uses: stg_fx_rates, fct_exchange_rates, dim_currencies, kpi_monthly_summary, dq_failing_values
WITH value_tests (table_name, column_name, test_name) AS (
    VALUES
        ('stg_fx_rates', 'rate_key', 'unique'),
        ('fct_exchange_rates', 'rate_key', 'unique'),
        ('dim_currencies', 'currency_code', 'unique'),
        ('raw_fx_rates', 'base_currency', 'accepted_values'),
        ('stg_fx_rates', 'base_currency', 'accepted_values'),
        ('fct_exchange_rates', 'base_currency', 'accepted_values'),
        ('fct_exchange_rates', 'daily_trend', 'accepted_values'),
        ('fct_exchange_rates', 'vs_30d_avg_label', 'accepted_values')
),
null_counts AS (
    SELECT 'raw_fx_rates' AS table_name, count(*) - count(COLUMNS(* EXCLUDE (loaded_at))) FROM raw_fx_rates
    UNION ALL BY NAME
    SELECT 'stg_fx_rates' AS table_name, count(*) - count(COLUMNS(['rate_key', 'rate_date', 'base_currency']))
    FROM stg_fx_rates
    UNION ALL BY NAME
    SELECT 'fct_exchange_rates' AS table_name, count(*) - count(COLUMNS(['rate_key', 'exchange_rate', 'base_currency']))
    FROM fct_exchange_rates
    UNION ALL BY NAME
    SELECT 'dim_currencies' AS table_name, count(*) - count(currency_code) AS currency_code FROM dim_currencies
    UNION ALL BY NAME
    SELECT 'kpi_monthly_summary' AS table_name, count(*) - count(avg_rate) AS avg_rate FROM kpi_monthly_summary
),
outcomes (table_name, column_name, test_name, failures) AS (
    SELECT table_name, column_name, test_name, count(failing_value)
    FROM value_tests LEFT JOIN dq_failing_values USING (table_name, column_name, test_name)
    GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'not_null', nulls
    FROM null_counts UNPIVOT (nulls FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL
    SELECT 'fct_exchange_rates', 'exchange_rate', 'rate_positive', count(*)
    FROM fct_exchange_rates WHERE NOT exchange_rate > 0
    UNION ALL
    SELECT 'fct_exchange_rates', 'rolling_30d_avg', 'avg_not_above_max', count(*)
    FROM fct_exchange_rates
    WHERE round(rolling_30d_max, 4) < round(rolling_30d_avg, 4) AND rolling_30d_max < rolling_30d_avg * (1 - 1e-12)
)
SELECT *, failures = 0 AS passed FROM outcomes
