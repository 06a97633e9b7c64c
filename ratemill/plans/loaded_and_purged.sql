-- uses: daily_load
SELECT * FROM daily_load WHERE base_currency <> 'GBP'
