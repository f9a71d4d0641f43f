SELECT model, date_trunc('month', date)::DATE AS month_start, count(*) FILTER (target IS NULL) AS n_pending,
    count(*) FILTER (target = 0 AND prediction = 0) AS tn, count(*) FILTER (target = 0 AND prediction = 1) AS fp,
    count(*) FILTER (target = 1 AND prediction = 0) AS fn, count(*) FILTER (target = 1 AND prediction = 1) AS tp,
    (tp + tn) / greatest(count(target), 1) AS accuracy,
    tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall
FROM ${prediction_outcomes}
GROUP BY 1, 2
