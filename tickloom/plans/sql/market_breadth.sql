SELECT coalesce(sector, 'unknown') AS sector, date, count(*) AS n_tickers,
    count(*) FILTER (daily_return > 0) AS n_advancing,
    count(*) FILTER (daily_return < 0) AS n_declining,
    count(*) FILTER (close - sma_50 > 0.000001) AS n_above_sma_50,
    median(volatility_20) AS median_volatility
FROM ${stream_features}
JOIN ohlcv USING (bar_id, ticker, date)
JOIN symbols USING (ticker)
GROUP BY 1, 2
