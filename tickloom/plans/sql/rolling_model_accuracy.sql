SELECT model, date, n_calls, n_right,
    if(count(*) OVER w = 20, sum(n_right) OVER w / sum(n_calls) OVER w, NULL) AS accuracy_20,
    if(count(*) OVER w = 20, sum(n_up) OVER w / sum(n_calls) OVER w, NULL) AS up_share_20
FROM (
    SELECT model, date, count(*) AS n_calls, count(*) FILTER (prediction = target) AS n_right, sum(target) AS n_up
    FROM ${resolved_calls}
    GROUP BY 1, 2
)
WINDOW w AS (PARTITION BY model ORDER BY date ROWS 19 PRECEDING)
