WITH marked AS (
    SELECT ticker, date, close, close = max(close) OVER (PARTITION BY ticker ORDER BY date) AS is_peak
    FROM ${current_bars}
    WHERE close > 0
),
stretches AS (
    SELECT ticker, peak_date, first(date ORDER BY close, date) AS trough_date, min(close) / max(close) - 1 AS depth
    FROM (SELECT *, max(date) FILTER (is_peak) OVER (PARTITION BY ticker ORDER BY date) AS peak_date FROM marked)
    GROUP BY 1, 2
)
SELECT ticker, peak_date, trough_date,
    lead(peak_date) OVER (PARTITION BY ticker ORDER BY peak_date) AS recovery_date, depth
FROM stretches
QUALIFY trough_date > peak_date
