SELECT ticker, count(*) AS n_rows, count(DISTINCT date) AS n_dates,
    min(date) AS first_date, max(date) AS last_date,
    count(*) FILTER (close IS NULL) AS n_missing_close,
    count(*) FILTER (close <= 0) AS n_nonpositive_close,
    count(open + high + low + close) FILTER (
        open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high
    ) AS n_bad_range,
    count(*) FILTER (coalesce(volume, -1) < 0) AS n_bad_volume,
    count(*) FILTER (loaded_at::DATE - date > 7) AS n_late
FROM ${finite_bars}
GROUP BY 1
