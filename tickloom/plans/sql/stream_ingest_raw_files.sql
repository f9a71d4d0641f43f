WITH files AS (SELECT * FROM ${ranked_downloads} WHERE ticker IN ${tracked_tickers})
SELECT ticker, date, open, high, low, close, volume, file_id, index
FROM ${file_bars}
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY file_id DESC, index DESC) = 1
