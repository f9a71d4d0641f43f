WITH files AS ${ranked_downloads},
headers AS (
    SELECT file_id, ticker, coalesce(any_value(names), []) AS names, count(*) FILTER (index >= 0) AS n_lines,
        ['date', 'open', 'high', 'low', 'close', 'volume'] AS required
    FROM files
    LEFT JOIN ${file_lines} USING (file_id, ticker)
    GROUP BY 1, 2
)
SELECT file_id, ticker,
    CASE
        WHEN len(names) = 0 THEN 'empty'
        WHEN NOT list_contains(names, 'date') THEN 'no_date'
        WHEN NOT list_has_all(names, required) THEN 'incomplete'
        ELSE 'ok'
    END AS status,
    coalesce(array_to_string(names, ','), '') AS column_names,
    coalesce(array_to_string(list_filter(required, lambda n: NOT list_contains(names, n)), ','), '')
        AS missing_columns,
    coalesce(array_to_string(
        list_filter(names, lambda n: NOT list_contains(required || ['dividends', 'stock_splits'], n)), ','
    ), '') AS extra_columns,
    n_lines
FROM headers
