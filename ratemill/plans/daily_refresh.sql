-- uses: kpi_monthly_summary over daily_load
SELECT * FROM kpi_monthly_summary_over_daily_load
