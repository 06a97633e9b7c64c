-- uses: fct_exchange_rates
SELECT test.column_name, test.test_name, fact.* EXCLUDE (key_rows)
FROM
    (SELECT *, count(rate_key) OVER (PARTITION BY rate_key) AS key_rows FROM fct_exchange_rates) AS fact,
    LATERAL (
        VALUES
            ('rate_key', 'unique', key_rows > 1),
            ('rate_key', 'not_null', rate_key IS NULL),
            ('exchange_rate', 'not_null', exchange_rate IS NULL),
            ('base_currency', 'not_null', base_currency IS NULL),
            ('base_currency', 'accepted_values', base_currency NOT IN ('EUR', 'USD', 'INR')),
            ('daily_trend', 'accepted_values',
                daily_trend NOT IN ('strengthening', 'weakening', 'unchanged', 'no_data')),
            ('vs_30d_avg_label', 'accepted_values',
                vs_30d_avg_label NOT IN ('above_average', 'below_average', 'at_average')),
            ('exchange_rate', 'rate_positive', exchange_rate <= 0),
            ('rolling_30d_avg', 'avg_not_above_max',
                round(rolling_30d_avg, 4) > round(rolling_30d_max, 4)
                AND rolling_30d_avg * (1 - 1e-12) > rolling_30d_max)
    ) AS test (column_name, test_name, fails)
WHERE fails
