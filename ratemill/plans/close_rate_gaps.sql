-- uses: missing_trading_days, cleaned_history
WITH gaps AS (
    SELECT gap_start + unnest(range(gap_end - gap_start + 1))::INTEGER AS rate_date, base_currency, target_currency
    FROM missing_trading_days
),
candidates AS (
    SELECT DISTINCT ON (rate_date, base_currency, target_currency) * FROM cleaned_history WHERE exchange_rate > 0
    ORDER BY loaded_at DESC, response_id DESC, exchange_rate DESC
),
closed AS (
    SELECT start_date + unnest(range(end_date - start_date + 1))::INTEGER
    FROM range_payloads SEMI JOIN cleaned_history USING (response_id)
    EXCEPT SELECT rate_date FROM raw_fx_rates
    EXCEPT SELECT rate_date FROM cleaned_history
)
SELECT
    rate_date, base_currency, target_currency,
    CASE
        WHEN exchange_rate IS NULL THEN if(rate_date IN (FROM closed), 'market_closed', 'missing')
        WHEN (rate_date, base_currency, target_currency) IN (
            SELECT (rate_date, upper(trim(base_currency, ' ')), upper(trim(target_currency, ' '))) FROM raw_fx_rates
        ) THEN 'corrected'
        ELSE 'filled'
    END AS outcome,
    exchange_rate, response_id
FROM gaps LEFT JOIN candidates USING (rate_date, base_currency, target_currency)
WHERE isodow(rate_date) <= 5
