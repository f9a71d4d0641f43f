SELECT f.bar_id AS feature_id, b.bar_id, f.* EXCLUDE (bar_id), b.open, b.high, b.low, b.close, b.volume
FROM ${compute_features_job} f
JOIN ohlcv b ON b.ticker = f.ticker AND b.date = f.date
