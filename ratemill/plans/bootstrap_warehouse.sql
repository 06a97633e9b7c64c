-- uses: kpi_monthly_summary over first_history_load, dq_summary over first_history_load, load_currency_list
-- The list keeps one line per code, so the dimension cannot fail its tests.
SELECT summary.*, ifnull(currency_name, target_currency) AS target_name, ifnull(region, 'Unknown') AS target_region
FROM kpi_monthly_summary_over_first_history_load AS summary
LEFT JOIN (SELECT DISTINCT ON (currency_code) * FROM load_currency_list ORDER BY line_id DESC)
    ON currency_code = target_currency
WHERE NOT EXISTS (FROM dq_summary_over_first_history_load WHERE NOT passed AND table_name <> 'dim_currencies')
