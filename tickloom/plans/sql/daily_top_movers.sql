WITH moves AS (
    SELECT date, ticker, close, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS daily_return
    FROM ${current_bars}
    WHERE close > 0
)
SELECT date, if(daily_return > 0, 'gainer', 'loser') AS side,
    row_number() OVER (PARTITION BY date, daily_return > 0 ORDER BY abs(daily_return) DESC, ticker)::INT AS place,
    ticker, close, daily_return
FROM moves
WHERE daily_return <> 0
QUALIFY place <= 10
