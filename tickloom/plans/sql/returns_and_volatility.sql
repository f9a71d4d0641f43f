SELECT bar_id, ticker, date, daily_return, volatility_20 FROM ${bar_indicators}
