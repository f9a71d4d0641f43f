SELECT * EXCLUDE (loaded_at) FROM ohlcv JOIN ${bar_indicators} USING (bar_id, ticker, date)
