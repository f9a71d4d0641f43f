SELECT f.*, coalesce(f.date >= arrivals.since, false) AS refreshed
FROM ${compute_features_job} f
LEFT JOIN (
    SELECT ticker, min(date) AS since FROM ohlcv WHERE loaded_at >= TIMESTAMP '2025-06-01' GROUP BY 1
) arrivals USING (ticker)
