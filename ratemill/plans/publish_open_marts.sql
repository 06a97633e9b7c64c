-- uses: monthly_table_totals, monthly_table_totals over daily_load, monthly_table_totals over loaded_and_purged
SELECT 1 AS publish_no, * FROM monthly_table_totals
UNION ALL SELECT 2, * FROM monthly_table_totals_over_daily_load
UNION ALL SELECT 3, * FROM monthly_table_totals_over_loaded_and_purged
