WITH bars AS (
    SELECT ticker, bar_id AS place, date, open, high, low, close, volume, false AS is_new FROM ${finite_bars}
    UNION ALL
    SELECT ticker, index, date, open, high, low, close, volume, true FROM ${delivered_bars}
)
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY date, is_new, place) AS row_no,
    * EXCLUDE (ticker, place)
FROM bars
