SELECT row_number() OVER (ORDER BY date, bar_id) AS row_no, date, open, high, low, close, volume
FROM ohlcv
WHERE ticker = 'ZUMQ'
