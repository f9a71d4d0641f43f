SELECT model, count(target) AS n_calls,
    count(*) FILTER (target = 0 AND prediction = 0) AS tn, count(*) FILTER (target = 0 AND prediction = 1) AS fp,
    count(*) FILTER (target = 1 AND prediction = 0) AS fn, count(*) FILTER (target = 1 AND prediction = 1) AS tp,
    round_even(10000 * (tp + tn) / greatest(n_calls, 1), 0) / 10000 AS accuracy,
    round_even(10000 * tp / greatest(tp + fp, 1), 0) / 10000 AS precision,
    round_even(10000 * tp / greatest(tp + fn, 1), 0) / 10000 AS recall
FROM (SELECT DISTINCT model FROM predictions)
LEFT JOIN ${resolved_calls} USING (model)
GROUP BY 1
