WITH daily AS (
    SELECT * FROM ${compute_features_job}
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY bar_id DESC) = 1
)
SELECT t.seq, t.ticker, t.ts, t.price, f.date AS feature_date, f.sma_50, f.ema_20, f.volatility_20
FROM ${valid_trades} t
ASOF LEFT JOIN daily f ON t.ticker = f.ticker AND t.ts::DATE > f.date
