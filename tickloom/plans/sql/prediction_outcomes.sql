SELECT * EXCLUDE (close, next_close) FROM ${calls_with_closes}
