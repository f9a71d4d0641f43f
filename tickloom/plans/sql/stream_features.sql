WITH series AS (
    SELECT bar_id AS id, ticker, date AS moment, close AS price
    FROM ${current_bars}
    WHERE ticker IN ${tracked_tickers}
)
SELECT ticker, moment AS date, id AS bar_id, * EXCLUDE (id, ticker, moment)
FROM ${series_indicators}
WHERE sma_50 IS NOT NULL
