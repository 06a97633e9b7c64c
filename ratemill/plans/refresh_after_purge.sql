-- uses: fct_exchange_rates over without_retired_base, kpi_monthly_summary over without_retired_base
-- uses: dim_currencies over without_retired_base
SELECT
    *,
    (SELECT count(*) FROM kpi_monthly_summary_over_without_retired_base) AS summary_rows,
    (SELECT count(*) FROM dim_currencies_over_without_retired_base) AS dimension_rows
FROM fct_exchange_rates_over_without_retired_base
