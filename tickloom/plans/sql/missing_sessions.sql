WITH expected AS (
    SELECT spans.ticker, days.date,
        EXISTS (
            SELECT 1 FROM ohlcv o WHERE o.ticker = spans.ticker AND o.date = days.date AND isfinite(o.close)
        ) AS is_present
    FROM (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM ohlcv GROUP BY 1) spans
    JOIN symbols USING (ticker)
    JOIN (SELECT DISTINCT * FROM trading_days) days
        ON days.market = symbols.market AND days.date BETWEEN first_date AND last_date
)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS n_sessions
FROM (SELECT *, sum(is_present::INT) OVER (PARTITION BY ticker ORDER BY date) AS n_present FROM expected)
WHERE NOT is_present
GROUP BY ticker, n_present
