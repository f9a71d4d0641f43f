SELECT ticker, date, bar_id, close, daily_return,
    lag(volatility_20) OVER (PARTITION BY ticker ORDER BY date) AS prior_volatility
FROM ${accepted_bar_features}
QUALIFY prior_volatility > 0.000001 AND abs(daily_return) > 3 * prior_volatility
