SELECT seq, ticker, ts, ema_10, ema_20, ema_50 FROM ${trade_indicators}
