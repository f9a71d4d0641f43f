WITH calls AS (
    SELECT * FROM predictions
    QUALIFY row_number() OVER (PARTITION BY model, ticker, date ORDER BY prediction_id DESC) = 1
),
moves AS (
    SELECT ticker, date, close, lead(date) OVER w AS next_date, lead(close) OVER w AS next_close
    FROM ${current_bars}
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT model, ticker, date, prediction,
    if(isfinite(probability) AND probability BETWEEN 0 AND 1, probability, NULL) AS probability,
    next_date, CASE WHEN next_close > close THEN 1 WHEN next_date IS NOT NULL THEN 0 END AS target,
    close, next_close
FROM calls
LEFT JOIN moves USING (ticker, date)
WHERE prediction IN (0, 1)
