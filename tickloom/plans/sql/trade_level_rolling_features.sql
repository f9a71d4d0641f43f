SELECT seq, ticker, ts, sma_10, sma_20, sma_50, trade_return, volatility_20 FROM ${trade_indicators}
