SELECT ticker, date, bar_id, open, high, low, close, volume, n_versions, conflicting
FROM ${current_bars}
JOIN (
    SELECT ticker, date, count(*) AS n_versions,
        count(DISTINCT (open, high, low, close, volume)) > 1 AS conflicting
    FROM ${finite_bars}
    GROUP BY 1, 2
) USING (ticker, date)
