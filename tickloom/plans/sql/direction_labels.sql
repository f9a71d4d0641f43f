-- Reads the caller's `joined`: feature rows beside the `close` of the bars of their date.
SELECT feature_id, bar_id, ticker, date, sma_10, sma_20, sma_50, ema_10, ema_20, ema_50, daily_return,
    volatility_20, lead(date) OVER w AS label_date,
    if(isfinite(close) AND isfinite(lead(close) OVER w) AND lead(close) OVER w > close, 1, 0) AS target
FROM joined
WINDOW w AS (PARTITION BY ticker ORDER BY date, feature_id, bar_id)
QUALIFY label_date IS NOT NULL
    AND sma_10 + sma_20 + sma_50 + ema_10 + ema_20 + ema_50 + daily_return + volatility_20 IS NOT NULL
