SELECT model, sector, month_start, actual AS target, called AS prediction,
    count(*) FILTER (cells.target = actual AND cells.prediction = called) AS n_calls
FROM (
    SELECT model, coalesce(sector, 'unknown') AS sector, date_trunc('month', date)::DATE AS month_start,
        target, prediction, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS called
    FROM ${resolved_calls}
    LEFT JOIN symbols USING (ticker)
) cells
GROUP BY 1, 2, 3, 4, 5
