SELECT * FROM ${bar_indicators} WHERE sma_50 IS NOT NULL AND ticker IN ${tracked_tickers}
