SELECT currency_code AS target_currency, min(region) AS listed_region FROM currency_meta GROUP BY currency_code
