SELECT ticker, date, open, high, low, close, volume, false AS is_new FROM ohlcv
UNION ALL
SELECT ticker, date, open, high, low, close, volume, true FROM ${delivered_bars}
