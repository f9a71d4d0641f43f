WITH series AS (
    SELECT bar_id AS id, ticker, date AS moment, close AS price
    FROM ohlcv
    WHERE isfinite(close) AND close > 0
    QUALIFY coalesce(
        date > max(date) OVER (PARTITION BY ticker ORDER BY bar_id ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW),
        true
    )
)
SELECT * RENAME (id AS bar_id, moment AS date, price AS close)
FROM ${series_indicators}
JOIN series USING (id, ticker, moment)
