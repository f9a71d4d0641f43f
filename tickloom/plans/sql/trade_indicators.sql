WITH series AS (SELECT seq AS id, ticker, ts AS moment, price FROM ${valid_trades})
SELECT * RENAME (id AS seq, moment AS ts, daily_return AS trade_return) FROM ${series_indicators}
