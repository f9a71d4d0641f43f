WITH split AS ${positional_split},
marked AS (
    SELECT ticker, subset,
        EXISTS (
            SELECT 1 FROM split other WHERE other.subset = 'train' AND other.date = own.date
                AND other.ticker <> own.ticker
        ) AS is_seen,
        date <= (SELECT max(date) FROM split WHERE subset = 'train') AS is_not_later
    FROM split own
)
SELECT ticker, count(*) FILTER (subset = 'train') AS n_train, count(*) FILTER (subset = 'test') AS n_test,
    count(*) FILTER (subset = 'test' AND is_seen) AS n_same_date,
    count(*) FILTER (subset = 'test' AND is_not_later) AS n_not_later,
    n_same_date / nullif(n_test, 0) AS leaked_share
FROM marked
GROUP BY 1
