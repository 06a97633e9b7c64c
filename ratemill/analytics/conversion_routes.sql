-- uses: quote_links
WITH RECURSIVE routes (rate_date, currency_code, hops, via_currency, units_per_eur)
USING KEY (rate_date, currency_code) AS (
    SELECT DISTINCT rate_date, here, 0, NULL::VARCHAR, 1::DOUBLE FROM quote_links WHERE here = 'EUR'
    UNION ALL (
        SELECT DISTINCT ON (link.rate_date, there)
            link.rate_date, there, hops + 1, here,
            if(is_reversed, units_per_eur / exchange_rate, units_per_eur * exchange_rate)
        FROM routes JOIN quote_links AS link ON link.rate_date = routes.rate_date AND here = routes.currency_code
        WHERE NOT EXISTS (
            FROM recurring.routes AS known WHERE known.rate_date = link.rate_date AND known.currency_code = there
        )
        ORDER BY here, is_reversed
    )
)
SELECT *
FROM (SELECT DISTINCT rate_date, here AS currency_code FROM quote_links)
LEFT JOIN routes USING (rate_date, currency_code)
