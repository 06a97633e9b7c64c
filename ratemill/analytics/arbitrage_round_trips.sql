-- uses: quote_links
WITH RECURSIVE best (rate_date, code, legs, amount) AS (
    SELECT DISTINCT rate_date, 'EUR', 0, 1::DOUBLE FROM quote_links
    UNION ALL
    SELECT best.rate_date, there, legs + 1, max(if(is_reversed, amount / exchange_rate, amount * exchange_rate))
    FROM best JOIN quote_links AS link ON link.rate_date = best.rate_date AND here = code
    WHERE legs < 5 AND here <> there
    GROUP BY ALL
)
SELECT rate_date, legs, amount AS best_factor FROM best WHERE code = 'EUR' AND legs >= 3
