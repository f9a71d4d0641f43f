WITH held AS (
    SELECT ticker, date, struct_pack(open, high, low, close, volume) AS bar FROM ${current_bars}
),
incoming AS (
    SELECT ticker, date, struct_pack(open, high, low, close, volume) AS bar FROM ${delivered_bars}
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY index DESC) = 1
)
SELECT ticker, date, unnest(coalesce(incoming.bar, held.bar)),
    CASE
        WHEN held.ticker IS NULL THEN 'inserted'
        WHEN incoming.ticker IS NULL THEN 'kept'
        WHEN held.bar IS DISTINCT FROM incoming.bar THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM held
FULL JOIN incoming USING (ticker, date)
