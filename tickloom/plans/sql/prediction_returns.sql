SELECT *, product(1 + picked_return) OVER (PARTITION BY model ORDER BY date) AS growth
FROM (
    SELECT model, date, count(*) AS n_calls, count(*) FILTER (prediction = 1) AS n_picked,
        avg(next_close / close - 1) AS all_return,
        coalesce(avg(next_close / close - 1) FILTER (prediction = 1), 0) AS picked_return
    FROM ${resolved_calls}
    WHERE close > 0 AND next_close > 0
    GROUP BY 1, 2
)
