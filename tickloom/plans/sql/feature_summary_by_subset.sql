SELECT subset, target, feature, count(*) AS n_rows, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, max(x) AS max_value
FROM ${training_set_by_position}
UNPIVOT (x FOR feature IN (sma_10, sma_20, sma_50, ema_10, ema_20, ema_50, daily_return, volatility_20))
GROUP BY 1, 2, 3
