SELECT bar_id, ticker, date, ema_10, ema_20, ema_50 FROM ${bar_indicators}
