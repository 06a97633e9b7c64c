-- uses: judged_responses, ingest_daily_payloads
WITH counted AS (
    SELECT
        run_id, requested_date, attempt,
        (SELECT count(*) FROM daily_payloads WHERE run_id = run.run_id) AS responses,
        (SELECT count(reason) FROM judged_responses WHERE run_id = run.run_id) AS unusable,
        (SELECT count(*) FROM ingest_daily_payloads WHERE run_id = run.run_id) AS rate_rows,
        (SELECT max(rate_date) FROM ingest_daily_payloads WHERE run_id = run.run_id) AS answered_date
    FROM load_runs AS run
)
SELECT
    *,
    CASE
        WHEN EXISTS (FROM judged_responses WHERE run_id = run.run_id AND reason <> 'no_data') THEN 'failed'
        WHEN EXISTS (FROM daily_payloads WHERE run_id = run.run_id AND http_status = 404) THEN 'no_data'
        WHEN 3 > (
            SELECT count(DISTINCT base_currency)
            FROM ingest_daily_payloads
            WHERE run_id = run.run_id AND rate_date = run.answered_date AND base_currency IN ('EUR', 'USD', 'INR')
        ) THEN 'incomplete'
        WHEN answered_date <> requested_date THEN 'other_date'
        ELSE 'complete'
    END AS outcome
FROM counted AS run
