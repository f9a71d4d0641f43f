SELECT ticker, date AS last_date, ema_10, ema_20, ema_50,
    max(abs(close)) OVER (PARTITION BY ticker) AS largest_close
FROM ${bars_with_features}
WHERE isfinite(close)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC, bar_id DESC) = 1
