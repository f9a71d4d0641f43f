WITH joined AS ${feature_bar_join},
labelled AS ${direction_labels}
SELECT ticker,
    (SELECT count(*) FROM ohlcv r WHERE r.ticker = t.ticker) AS n_bars,
    (SELECT count(DISTINCT feature_id) FROM joined r WHERE r.ticker = t.ticker) AS n_features,
    (SELECT count(*) FROM joined r WHERE r.ticker = t.ticker) AS n_joined,
    greatest((SELECT count(*) FROM joined r WHERE r.ticker = t.ticker) - 1, 0) AS n_labelled,
    (SELECT count(*) FROM labelled r WHERE r.ticker = t.ticker) AS n_training,
    (SELECT count(*) FROM labelled r WHERE r.ticker = t.ticker AND target = 1) AS n_up
FROM ${tracked_tickers} t
