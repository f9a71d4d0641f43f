-- Reads the caller's `files`: `file_id`, `ticker` and `body`. The header is the line with index -1.
WITH split AS (
    SELECT file_id, ticker,
        list_filter(
            regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n|\r$'),
            lambda line: trim(line, ' ' || chr(9)) <> ''
        ) AS lines
    FROM files
),
parsed AS (
    SELECT file_id, ticker, index, line,
        list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
            lambda field: if(field LIKE '"%', replace(regexp_replace(field, '^"|"$', '', 'g'), '""', '"'), field)
        ) AS fields
    FROM (SELECT file_id, ticker, generate_subscripts(lines, 1) - 2 AS index, unnest(lines) AS line FROM split)
)
SELECT parsed.*, list_transform(header.fields, lambda name: replace(lower(name), ' ', '_')) AS names
FROM parsed
JOIN parsed header ON header.file_id = parsed.file_id AND header.index = -1
