-- uses: daily_series
WITH closes AS (
    SELECT
        [base_currency, target_currency] AS pair, date_trunc('month', rate_date)::DATE AS rate_month,
        arg_max(exchange_rate, rate_date) AS close_rate
    FROM daily_series
    GROUP BY ALL
)
SELECT
    this.pair[1] AS base_currency, this.pair[2] AS target_currency, this.rate_month, this.close_rate,
    (this.close_rate - month_ago.close_rate) / month_ago.close_rate * 100 AS mom_pct,
    (this.close_rate - december.close_rate) / december.close_rate * 100 AS ytd_pct,
    (this.close_rate - year_ago.close_rate) / year_ago.close_rate * 100 AS yoy_pct
FROM closes AS this
LEFT JOIN closes AS month_ago
    ON month_ago.pair = this.pair AND month_ago.rate_month = this.rate_month - INTERVAL 1 MONTH
LEFT JOIN closes AS december
    ON december.pair = this.pair AND december.rate_month = make_date(year(this.rate_month) - 1, 12, 1)
LEFT JOIN closes AS year_ago
    ON year_ago.pair = this.pair AND year_ago.rate_month = this.rate_month - INTERVAL 1 YEAR
