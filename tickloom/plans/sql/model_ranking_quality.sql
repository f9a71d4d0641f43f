-- The area under the curve from the rank sum of the rises, ties sharing their mean rank.
SELECT model, count(*) FILTER (target = 1) AS n_up, count(*) FILTER (target = 0) AS n_down,
    (sum(mean_rank * target) - n_up * (n_up + 1) / 2) / nullif(n_up * n_down, 0) AS auc,
    avg(pow(probability - target, 2)) AS brier
FROM (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
    FROM ${resolved_calls}
    WHERE probability IS NOT NULL
    WINDOW w AS (PARTITION BY model ORDER BY probability)
)
GROUP BY 1
