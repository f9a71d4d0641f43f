SELECT * FROM ${daily_bars}
