SELECT file_id, ticker, index,
    CASE
        WHEN NOT list_contains(names, 'date') THEN 'no_date_column'
        WHEN date_text <> '' THEN 'bad_date'
        ELSE 'missing_date'
    END AS reason,
    line
FROM ${newest_download_lines}
WHERE date IS NULL
