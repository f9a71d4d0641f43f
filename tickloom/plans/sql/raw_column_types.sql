WITH files AS ${ranked_downloads},
cells AS (
    SELECT file_id, column_no, names[column_no] AS column_name, index >= 0 AS is_data,
        trim(fields[column_no], ' ') AS cell,
        is_data AND coalesce(cell, '') NOT IN ('', 'NaN', 'null', 'N/A') AS is_present
    FROM (SELECT *, generate_subscripts(names, 1)::INT AS column_no FROM ${file_lines})
),
counted AS (
    SELECT file_id, column_no, column_name, count(*) FILTER (is_present) AS n_present,
        count(*) FILTER (is_data AND NOT is_present) AS n_missing,
        count(*) FILTER (is_present AND regexp_full_match(cell, '[+-]?\d+')) AS n_integers,
        count(*) FILTER (is_present AND regexp_full_match(cell, '-?inf|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            AS n_numbers
    FROM cells
    GROUP BY 1, 2, 3
)
SELECT file_id, column_no, column_name,
    CASE
        WHEN n_present = 0 THEN 'empty'
        WHEN n_integers = n_present + n_missing THEN 'bigint'
        WHEN n_numbers = n_present THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    n_present, n_missing
FROM counted
