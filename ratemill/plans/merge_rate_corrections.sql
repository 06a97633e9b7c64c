-- uses: feed_closes
SELECT
    rate_date, base_currency, target_currency,
    if(merge_action = 'kept', stored_rate, fetched_rate) AS exchange_rate,
    if(merge_action = 'kept', stored_at, fetched_at) AS loaded_at,
    merge_action
FROM (
    SELECT
        *,
        CASE
            WHEN stored_at IS NULL THEN 'inserted'
            WHEN fetched_at > stored_at AND fetched_rate <> stored_rate THEN 'updated'
            ELSE 'kept'
        END AS merge_action
    FROM raw_fx_rates AS stored (rate_date, base_currency, target_currency, stored_rate, stored_at)
    FULL JOIN feed_closes AS fetched (rate_date, base_currency, target_currency, fetched_rate, fetched_at)
        USING (rate_date, base_currency, target_currency)
)
