WITH daily AS ${current_bars}
SELECT ticker, grain, period_start,
    first(open ORDER BY date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY date) FILTER (close IS NOT NULL) AS close,
    coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS volume, count(*) AS n_days
FROM (
    SELECT *, 'week' AS grain, date_trunc('week', date)::DATE AS period_start FROM daily
    UNION ALL
    SELECT *, 'month', date_trunc('month', date)::DATE FROM daily
)
GROUP BY 1, 2, 3
