WITH series AS (SELECT bar_id AS id, ticker, date AS moment, close AS price FROM ${finite_bars})
SELECT * RENAME (id AS bar_id, moment AS date) FROM ${series_indicators}
