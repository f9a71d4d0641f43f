WITH merged AS MATERIALIZED (SELECT row_number() OVER (ORDER BY ticker, date) AS id, * FROM ${upsert_ohlcv_job}),
series AS (SELECT id, ticker, date AS moment, close AS price FROM merged)
SELECT ticker, moment AS date, * EXCLUDE (id, ticker, moment)
FROM ${series_indicators}
WHERE sma_50 IS NOT NULL AND volatility_20 IS NOT NULL AND id IN (SELECT id FROM merged WHERE outcome = 'inserted')
