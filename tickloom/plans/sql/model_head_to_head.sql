WITH verdicts AS (SELECT model, ticker, date, prediction = target AS is_right FROM ${resolved_calls})
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_shared,
    count(*) FILTER (a.is_right AND b.is_right) AS both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
    count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
    count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
    (only_a_right - only_b_right) / n_shared AS accuracy_gap
FROM verdicts a
JOIN verdicts b USING (ticker, date)
WHERE a.model < b.model
GROUP BY 1, 2
