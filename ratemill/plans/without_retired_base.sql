SELECT * FROM raw_fx_rates WHERE base_currency IS DISTINCT FROM 'GBP'
