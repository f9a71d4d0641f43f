WITH series AS (SELECT seq AS id, ticker, seq AS moment, price FROM ${valid_trades})
SELECT ticker, count(*) OVER (PARTITION BY ticker) AS n_trades, id AS last_seq, price AS last_price,
    sma_50, ema_10, ema_20, ema_50, volatility_20
FROM ${series_indicators}
JOIN series USING (id, ticker)
QUALIFY id = max(id) OVER (PARTITION BY ticker)
