SELECT bar_id, ticker, date, sma_10, sma_20, sma_50 FROM ${bar_indicators}
