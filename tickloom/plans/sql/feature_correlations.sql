WITH cells AS (
    SELECT feature_id, bar_id, variable, x
    FROM (SELECT * REPLACE (target::DOUBLE AS target) FROM ${training_set})
    UNPIVOT (
        x FOR variable IN (sma_10, sma_20, sma_50, ema_10, ema_20, ema_50, daily_return, volatility_20, target)
    )
)
SELECT a.variable AS name_a, b.variable AS name_b, count(*) AS n_rows,
    if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM cells a
JOIN cells b USING (feature_id, bar_id)
WHERE a.variable < b.variable
GROUP BY 1, 2
