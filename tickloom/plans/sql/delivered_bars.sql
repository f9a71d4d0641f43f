WITH files AS (
    SELECT file_name AS file_id, regexp_replace(file_name, '\.clean\.csv$', '') AS ticker, body FROM clean_files
)
SELECT * FROM ${file_bars} WHERE date IS NOT NULL AND ticker IN ${tracked_tickers}
