-- uses: missing_trading_days
SELECT
    base_currency, gap_start AS start_date, gap_end AS end_date, (place - 1) // 14 + 1 AS basket_no,
    string_agg(target_currency, ',' ORDER BY target_currency) AS targets, sum(weekdays)::BIGINT AS missing_rates,
    sum(stored_days)::BIGINT AS corrections
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY base_currency, gap_start, gap_end ORDER BY target_currency) AS place,
        (
            SELECT count(DISTINCT rate_date) FROM raw_fx_rates AS stored
            WHERE upper(trim(stored.base_currency, ' ')) = gap.base_currency
                AND upper(trim(stored.target_currency, ' ')) = gap.target_currency
                AND rate_date BETWEEN gap_start AND gap_end AND isodow(rate_date) <= 5
        ) AS stored_days
    FROM missing_trading_days AS gap
    WHERE base_currency IN ('EUR', 'USD', 'INR')
)
GROUP BY ALL
