WITH latest AS (
    SELECT * FROM ${compute_features_job}
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC, bar_id DESC) = 1
)
SELECT f.ticker, f.bar_id, f.date, own.close, f.* EXCLUDE (ticker, bar_id, date),
    (
        SELECT count(*) FROM ohlcv later
        WHERE later.ticker = f.ticker AND (later.date, later.bar_id) > (f.date, f.bar_id)
    ) AS bars_behind,
    ((SELECT max(date) FROM ohlcv) - f.date)::INT AS days_behind
FROM latest f
JOIN ohlcv own USING (bar_id)
