SELECT model, threshold_pct::INT AS threshold_pct,
    count(*) FILTER (target = 0 AND NOT is_called) AS tn, count(*) FILTER (target = 0 AND is_called) AS fp,
    count(*) FILTER (target = 1 AND NOT is_called) AS fn, count(*) FILTER (target = 1 AND is_called) AS tp,
    (tp + tn) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall
FROM (
    SELECT *, probability > threshold_pct / 100 AS is_called
    FROM (SELECT *, unnest(range(5, 100, 5)) AS threshold_pct FROM ${resolved_calls} WHERE probability IS NOT NULL)
)
GROUP BY 1, 2
