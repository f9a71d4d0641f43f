WITH files AS (SELECT * FROM ${ranked_downloads} WHERE age = 1 AND ticker IN ${tracked_tickers})
SELECT * FROM ${file_bars}
