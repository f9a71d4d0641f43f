-- Every data line of the caller's `files`, with null for a date or number that cannot be read.
WITH numbers AS (
    SELECT *, fields[list_position(names, 'date')] AS date_text,
        list_transform(fields, lambda field: CASE
            WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(field AS DOUBLE))
            THEN try_cast(field AS DOUBLE)
        END) AS number
    FROM ${file_lines}
    WHERE index >= 0
)
SELECT file_id, ticker, index, line, names, date_text,
    if(regexp_matches(date_text, '^\d{4}-\d\d-\d\d'), try_cast(date_text[:10] AS DATE), NULL) AS date,
    number[list_position(names, 'open')] AS open, number[list_position(names, 'high')] AS high,
    number[list_position(names, 'low')] AS low, number[list_position(names, 'close')] AS close,
    number[list_position(names, 'volume')] AS units,
    if(units = floor(units), try_cast(units AS BIGINT), NULL) AS volume,
    number[list_position(names, 'capital_gains')] AS capital_gains
FROM numbers
