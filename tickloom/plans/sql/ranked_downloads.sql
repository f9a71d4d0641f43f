SELECT file_id, regexp_replace(file_name, '\.csv$', '') AS ticker, body,
    row_number() OVER (PARTITION BY file_name ORDER BY file_id DESC) AS age,
    count(*) OVER (PARTITION BY file_name) AS n_downloads
FROM raw_files
