WITH files AS (SELECT * FROM ${ranked_downloads} WHERE age <= 2 AND n_downloads >= 2),
bars AS (
    SELECT * FROM ${file_bars}
    JOIN (SELECT file_id, age FROM files) USING (file_id)
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, date ORDER BY index DESC) = 1
)
SELECT ticker, date,
    CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'changed' END AS difference,
    o.close AS old_close, n.close AS new_close, o.volume AS old_volume, n.volume AS new_volume
FROM (SELECT * FROM bars WHERE age = 2) o
FULL JOIN (SELECT * FROM bars WHERE age = 1) n USING (ticker, date)
WHERE o.age IS NULL OR n.age IS NULL
    OR (o.open, o.high, o.low, o.close, o.volume) IS DISTINCT FROM (n.open, n.high, n.low, n.close, n.volume)
