WITH series AS (SELECT bar_id AS id, ticker, date AS moment, close AS price FROM ${current_bars}),
sides AS (
    SELECT *, sma_10 - sma_50 > 0.000001 AS is_above
    FROM ${series_indicators}
    JOIN series USING (id, ticker, moment)
)
SELECT ticker, moment AS date, if(is_above, 'up', 'down') AS direction, price AS close, sma_10, sma_50
FROM sides
QUALIFY is_above <> lag(is_above) OVER (PARTITION BY ticker ORDER BY moment)
