WITH actions AS ${standing_actions}
SELECT b.ticker, b.date, open, high, low, close, volume,
    coalesce(d.amount, 0) AS dividends, coalesce(s.amount, 0) AS stock_splits
FROM ${daily_bars} b
LEFT JOIN actions d ON d.ticker = b.ticker AND d.ex_date = b.date AND d.kind = 'dividend'
LEFT JOIN actions s ON s.ticker = b.ticker AND s.ex_date = b.date AND s.kind = 'split'
WHERE b.ticker IN ${tracked_tickers} AND b.date > DATE '2020-06-30' AND b.date <= DATE '2025-06-30'
